"""Ready-to-run attribution jobs over a folder of event tables.

Every job takes a ``SparkSession`` and the folder holding the tables (see
:mod:`touchcredit.sources.tables`) and returns a lazy ``DataFrame``. They are
thin compositions of the operators in :mod:`touchcredit.operators`; a user with
other tables calls those operators directly.

The tracker's event log ``touch_events`` is bound as: user = ``client_id``,
timestamp = ``event_time``, channel = ``traffic_source``, event type =
``action``, revenue = ``amount``, ties broken by ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions.cleaning import clean_amount
from touchcredit.operators import lift, metrics, models, resampling, transitions
from touchcredit.operators.chain import markov_chain_credits as chain_credits
from touchcredit.operators.journeys import journeys_from_stats
from touchcredit.operators.prepare import (
    TRACKER_BINDING,
    conversion_events as _conversion_events,
    filter_date_range,
    map_columns,
    prepare_tracker_events,
)
from touchcredit.plans.pipeline import AttributionRun, touch_statistics
from touchcredit.sources.storage import reusable
from touchcredit.sources.tables import read_table

# Conversion event types used by the event-type jobs.
PURCHASE_AND_SIGNUP = ("purchase", "signup")
# The date range used by the range job.
RANGE_START, RANGE_END = "2026-04-06", "2026-04-19"
# Decay factors of the sensitivity sweep.
SWEEP_DECAYS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "touch_events")


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_tracker_events(_events(spark, base_dir))


def _stats(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    return touch_statistics(_prepared(spark, base_dir), **kw)


# ---------------------------------------------------------------- preparation


def map_event_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """touch_events bound to the five roles (values unchanged), event_id as seq."""
    b = TRACKER_BINDING
    return map_columns(
        _events(spark, base_dir),
        b["user_id"], b["timestamp"], b["channel"], b["event_type"], b["revenue"], seq_col="event_id",
    )


def clean_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every touch with a numeric revenue: null and NaN become 0.0, refunds stay."""
    ev = _events(spark, base_dir)
    return ev.select("event_id", "ingested_at", clean_amount("amount").alias("revenue"))


def clean_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared touches: rows without user or time dropped, revenue and channel cleaned."""
    return _prepared(spark, base_dir).select("user_id", "timestamp", "channel", "event_type", "revenue", "seq")


def touches_in_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """touch_events rows from 2026-04-06 00:00 to 2026-04-19 00:00 inclusive."""
    return filter_date_range(_events(spark, base_dir), "event_time", RANGE_START, RANGE_END)


def conversion_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared touches with positive revenue, whatever their event type."""
    return _conversion_events(clean_touches(spark, base_dir))


def ordered_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared touches numbered per user by (timestamp, event_id, channel)."""
    s = _stats(spark, base_dir)
    return s.select("user_id", "timestamp", "channel", "event_type", "revenue", "seq", "position")


# ------------------------------------------------------------------- journeys


def journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """One journey per conversion plus one per never-converting user."""
    return journeys_from_stats(_stats(spark, base_dir))


def converting_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The journeys of conversions only."""
    return journeys(spark, base_dir).where(F.col("has_conversion"))


def non_converting_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """One journey per user who never converts, with revenue 0.0."""
    return journeys(spark, base_dir).where(~F.col("has_conversion"))


def event_type_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journeys whose conversions are purchases and signups by event type."""
    return journeys_from_stats(_stats(spark, base_dir, conversion_types=PURCHASE_AND_SIGNUP))


# -------------------------------------------------------------------- metrics


def journey_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, touches, converting and non-converting users, revenue and rates."""
    return metrics.journey_summary(_stats(spark, base_dir))


def touches_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each channel's occurrences across all journeys."""
    return metrics.touches_by_channel(_stats(spark, base_dir))


def journey_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journeys per length, split by conversion."""
    return metrics.journey_length_histogram(_stats(spark, base_dir))


def journey_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of journey length and the exact maximum."""
    return metrics.journey_length_quantiles(_stats(spark, base_dir))


def daily_conversion_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions, converting users, revenue and mean journey length per day."""
    return metrics.daily_conversion_metrics(_stats(spark, base_dir))


def top_users_by_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 users with the most touches."""
    return metrics.top_users_by_touches(_stats(spark, base_dir))


# --------------------------------------------------------------------- models


def _weights(spark: SparkSession, base_dir: str, decays=(0.5,)) -> DataFrame:
    return models.channel_weights(_stats(spark, base_dir, decays=decays), n_decays=len(decays))


def last_click_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last-touch credits: each journey's equal share goes to its last channel."""
    return models.model_credits(_weights(spark, base_dir), "last_click").drop("R")


def linear_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear credits: each journey's share split evenly over its touches."""
    return models.model_credits(_weights(spark, base_dir), "linear").drop("R")


def time_decay_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position-decay credits with factor 0.5."""
    return models.model_credits(_weights(spark, base_dir), "time_decay").drop("R")


def removal_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of journeys lost when each channel is deleted."""
    return models.removal_effects(_weights(spark, base_dir))


def markov_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue in proportion to journeys made of one channel alone."""
    return models.model_credits(_weights(spark, base_dir), "markov").drop("R")


def rescaled_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four models' credits, each rescaled to add up to total revenue."""
    return models.rescaled_credits(_weights(spark, base_dir)).drop("R")


def value_weighted_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last-click, linear and time-decay weights times each journey's own revenue."""
    return models.value_weighted_credits(_weights(spark, base_dir))


def data_driven_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credits by the conversions that would be lost without a channel, learnt from all users."""
    return lift.data_driven_credits(prepare_tracker_events(read_table(spark, base_dir, "touch_events")))


def time_decay_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time-decay credits for decays 0, 0.25, 0.5, 0.75 and 1 from one scan."""
    w = _weights(spark, base_dir, decays=SWEEP_DECAYS)
    return models.decay_sweep_credits(w, SWEEP_DECAYS)


def credit_standard_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each credit would vary by chance with other visitors."""
    return resampling.credit_standard_errors(_stats(spark, base_dir))


def channel_rank_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels ranked within each model, with their percentage of revenue."""
    credits = models.rescaled_credits(_weights(spark, base_dir))
    ranked = models.channel_ranking(credits, group_cols=["model"])
    return ranked.select("model", "channel", "credit", "share_pct", "rank")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four models side by side per channel, with markov minus last click."""
    return AttributionRun(_prepared(spark, base_dir)).comparison


def channel_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels ranked by markov credit, with share of revenue and labels."""
    return AttributionRun(_prepared(spark, base_dir)).ranking


def markov_chain_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Removal-effect credits on a first-order absorbing chain."""
    stats = reusable(metrics.channel_pair_totals(_stats(spark, base_dir)))
    chain = transitions.absorbing_chain_transitions(stats)
    totals = stats.agg(F.coalesce(F.sum("end_revenue"), F.lit(0.0)).alias("R"))
    return chain_credits(chain, totals)


# ---------------------------------------------------------------- transitions


def transition_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of moving from one channel to the next within journeys."""
    return transitions.transition_probabilities(_stats(spark, base_dir))


def start_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of journeys starting with each channel."""
    return transitions.start_probabilities(_stats(spark, base_dir))


def ending_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel, journeys ending with it over journeys containing it."""
    return transitions.ending_rates(_stats(spark, base_dir))


def flow_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted edges START -> channels -> CONVERSION of the flow graph."""
    return transitions.flow_edges(_stats(spark, base_dir))


def flow_edges_split_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow edges with non-converting journeys ending in DROPOUT."""
    return transitions.flow_edges(_stats(spark, base_dir), split_outcomes=True)


def flow_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow graph nodes numbered in label order."""
    return transitions.flow_nodes(flow_edges(spark, base_dir))


def absorbing_chain_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transition probabilities of the START/CONVERSION/DROPOUT chain."""
    return transitions.absorbing_chain_transitions(_stats(spark, base_dir))


# ---------------------------------------------------------------------- paths


def top_journey_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent channel paths with conversions and revenue.

    Ties in frequency go to the path whose channels joined with ' > ' sort
    first.
    """
    return metrics.top_journey_paths(_stats(spark, base_dir))


def top_journey_paths_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 channel paths that earned the most revenue, to the cent."""
    return metrics.top_journey_paths_by_value(_stats(spark, base_dir))


def approx_distinct_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact journey count and an estimate of the distinct channel paths."""
    return metrics.approx_distinct_paths(_stats(spark, base_dir))
