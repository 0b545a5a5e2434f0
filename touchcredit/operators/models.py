"""Attribution models over per-touch journey statistics.

``N`` is the number of journeys, converting or not, and ``R`` their total
revenue. Every journey counts the same whatever it earned: the models divide
``R / N`` per journey among its touches, then add up per channel.

* last click: the journey's last touch gets the whole share;
* linear: each of its ``n`` touches gets ``1 / n`` of it;
* time decay: touch ``i`` gets ``d**(n - i) / S`` of it, ``S`` the sum of the weights;
* markov (removal effect): ``R`` divided in proportion to the number of
  journeys made of one channel alone, which is the relative drop in non-empty
  journeys when the channel is deleted from all of them.

All results are small tables keyed by channel (and optional segment columns),
computed with one partial aggregation over the statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODEL_NAMES = ("last_click", "linear", "time_decay", "markov")
# Model names accepted from users, mapped to result names; "both" means all four.
MODEL_CHOICES = {
    "last-click": ("last_click",),
    "linear": ("linear",),
    "time-decay": ("time_decay",),
    "markov": ("markov",),
    "both": MODEL_NAMES,
}


def models_for(choice: str) -> tuple[str, ...]:
    """Result model names for a user's model choice; raises on an unknown one."""
    try:
        return MODEL_CHOICES[choice]
    except KeyError:
        raise ValueError(
            f"unknown model {choice!r}; expected one of {', '.join(MODEL_CHOICES)}"
        ) from None


WEIGHT_COLUMNS_1 = ("last", "last_value", "linear", "linear_value", "decay_0", "decay_value_0", "solo", "touches")


def channel_sums(stats: DataFrame, by: Sequence[str] = (), n_decays: int = 1) -> DataFrame:
    """Per ``by`` columns and channel, every model's summed touch weights.

    Columns: ``last`` (journeys ending on the channel), ``last_value`` (their
    revenue), ``linear``, ``linear_value``, ``decay_<i>``, ``decay_value_<i>``,
    ``solo``, ``touches`` (occurrences over all journeys). All are sums, so
    partial tables (for example per user) add up to the whole.
    """
    aggs = [
        F.sum("journey_ends").alias("last"),
        F.sum("end_revenue").alias("last_value"),
        F.sum("linear_weight").alias("linear"),
        F.sum("linear_value_weight").alias("linear_value"),
        *[F.sum(f"decay_weight_{i}").alias(f"decay_{i}") for i in range(n_decays)],
        *[F.sum(f"decay_value_weight_{i}").alias(f"decay_value_{i}") for i in range(n_decays)],
        F.sum("solo_ends").alias("solo"),
        F.sum("journeys_containing").alias("touches"),
    ]
    return stats.where(F.col("journeys_containing") > 0).groupBy(*by, "channel").agg(*aggs)


def with_totals(per_channel: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``N``, ``R`` and ``solo_total`` of each segment to a per-channel table."""
    g = list(group_cols)
    # The per-channel table has one row per channel. Totals come from a window
    # over it: joining an aggregate back would give it two consumers, and
    # Spark would then recompute the statistics behind it for each.
    W = Window.partitionBy(*g) if g else Window.partitionBy()
    return per_channel.withColumns(
        {
            "N": F.sum("last").over(W),
            "R": F.sum("last_value").over(W),
            "solo_total": F.sum("solo").over(W),
        }
    )


def channel_weights(stats: DataFrame, group_cols: Sequence[str] = (), n_decays: int = 1) -> DataFrame:
    """Per channel, every model's summed weights plus the totals ``N`` and ``R``.

    One row per channel that appears in a journey. See :func:`channel_sums`
    and :func:`with_totals`.
    """
    return with_totals(channel_sums(stats, group_cols, n_decays), group_cols)


def _credit_column(model: str, decay_index: int = 0) -> tuple[Column, Column]:
    share = F.try_divide(F.col("R"), F.col("N").cast("double"))
    if model == "last_click":
        return share * F.col("last"), F.col("last") > 0
    if model == "linear":
        return share * F.col("linear"), F.lit(True)
    if model == "time_decay":
        return share * F.col(f"decay_{decay_index}"), F.lit(True)
    if model == "markov":
        solo = F.try_divide(F.col("solo").cast("double"), F.col("solo_total"))
        return F.coalesce(F.col("R") * solo, F.lit(0.0)), F.lit(True)
    raise ValueError(f"unknown model {model!r}")


def model_credits(weights: DataFrame, model: str, group_cols: Sequence[str] = (), decay_index: int = 0) -> DataFrame:
    """``(group..., channel, credit, R)`` for one model from :func:`channel_weights`.

    Last click has a row per channel that ends a journey; the other models have
    a row per channel in any journey. Markov credits are all 0.0 when no journey
    is made of a single channel.
    """
    g = list(group_cols)
    credit, keep = _credit_column(model, decay_index)
    return weights.where(keep).select(*g, "channel", F.coalesce(credit, F.lit(0.0)).alias("credit"), "R")


def _explode_models(weights: DataFrame, group_cols: Sequence[str], items: list) -> DataFrame:
    """One row per (model, channel) from a single pass over ``weights``.

    ``items`` holds ``(model, credit, keep)`` column triples; rows whose ``keep``
    is false are dropped. A single projection keeps every model on one branch
    of the plan, so the statistics behind ``weights`` are computed once.
    """
    g = list(group_cols)
    arr = F.array(
        *[F.struct(F.lit(m).alias("model"), c.cast("double").alias("credit"), k.alias("keep")) for m, c, k in items]
    )
    return (
        weights.select(*g, "channel", "R", F.explode(arr).alias("_m"))
        .where(F.col("_m.keep"))
        .select(*g, F.col("_m.model").alias("model"), "channel", F.col("_m.credit").alias("credit"), "R")
    )


def value_weighted_credits(weights: DataFrame, group_cols: Sequence[str] = (), decay_index: int = 0) -> DataFrame:
    """Model weights applied to each journey's own revenue instead of ``R / N``.

    ``(group..., model, channel, credit)`` for last_click, linear and time_decay.
    Non-converting journeys add nothing.
    """
    yes = F.lit(True)
    items = [
        ("last_click", F.col("last_value"), F.col("last") > 0),
        ("linear", F.col("linear_value"), yes),
        ("time_decay", F.col(f"decay_value_{decay_index}"), yes),
    ]
    return _explode_models(weights, group_cols, items).drop("R")


def removal_effects(weights: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Share of journeys lost when a channel is deleted from every journey.

    Equals the number of journeys made of that channel alone divided by ``N``.
    """
    g = list(group_cols)
    return weights.select(
        *g, "channel", (F.col("solo").cast("double") / F.col("N").cast("double")).alias("removal_effect")
    )


def rescale(credits: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rescale each model's credits to add up to ``R`` when their sum is positive.

    Expects ``(group..., model, channel, credit, R)``. Credits whose sum is zero or
    negative, such as an all-zero markov result, are left unchanged.
    """
    W = Window.partitionBy(*group_cols, "model")
    total = F.sum("credit").over(W)
    factor = F.when((total > 0) & (total != F.col("R")), F.col("R") / total).otherwise(F.lit(1.0))
    return credits.withColumn("credit", F.col("credit") * factor)


def rescaled_credits(
    weights: DataFrame,
    models: Sequence[str] = MODEL_NAMES,
    group_cols: Sequence[str] = (),
    decay_index: int = 0,
) -> DataFrame:
    """Long table ``(group..., model, channel, credit, R)`` of the chosen models, rescaled."""
    items = []
    for m in models:
        credit, keep = _credit_column(m, decay_index)
        items.append((m, F.coalesce(credit, F.lit(0.0)), keep))
    return rescale(_explode_models(weights, group_cols, items), group_cols)


def decay_sweep_credits(weights: DataFrame, decays: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., decay, channel, credit)`` of time decay for several factors at once."""
    g = list(group_cols)
    arr = F.array(
        *[
            F.struct(F.lit(float(d)).alias("decay"), _credit_column("time_decay", i)[0].alias("credit"))
            for i, d in enumerate(decays)
        ]
    )
    return weights.select(*g, "channel", F.explode(arr).alias("_d")).select(
        *g, F.col("_d.decay").alias("decay"), "channel", F.coalesce(F.col("_d.credit"), F.lit(0.0)).alias("credit")
    )


def model_comparison(
    credits: DataFrame,
    models: Sequence[str] = MODEL_NAMES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """One row per channel with a credit column per model, gaps filled with 0.0.

    With two or more models ``delta`` is the last model's credit minus the
    first's (markov minus last click for all four).
    """
    g = list(group_cols)
    cols = [
        F.coalesce(F.sum(F.when(F.col("model") == m, F.col("credit"))), F.lit(0.0)).alias(m) for m in models
    ]
    wide = credits.groupBy(*g, "channel").agg(*cols)
    if len(models) >= 2:
        wide = wide.withColumn("delta", F.col(models[-1]) - F.col(models[0]))
    return wide


def channel_ranking(credits: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank channels by credit with their percentage of ``R`` and top/lowest labels.

    Expects ``(group..., channel, credit, R)``. Ties go to the channel that sorts
    first. The last rank is labelled ``lowest`` when there are two or more
    channels; a lone channel is ``top``.
    """
    g = list(group_cols)
    W = Window.partitionBy(*g).orderBy(F.col("credit").desc(), F.col("channel").asc())
    n = F.count(F.lit(1)).over(Window.partitionBy(*g))
    ranked = credits.withColumns({"rank": F.row_number().over(W), "_n": n})
    label = F.when(F.col("rank") == 1, F.lit("top")).when(
        (F.col("rank") == F.col("_n")) & (F.col("_n") >= 2), F.lit("lowest")
    )
    share = F.when(F.col("R") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("credit") / F.col("R"))
    return ranked.select(
        *g,
        "channel",
        "credit",
        share.alias("share_pct"),
        F.col("rank").cast("int").alias("rank"),
        label.alias("label"),
    )
