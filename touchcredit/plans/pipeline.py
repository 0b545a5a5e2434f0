"""Composition of the attribution steps over prepared touches.

``AttributionRun`` holds the lazily built tables of one attribution job: the
per-touch statistics, per-channel model weights, rescaled credits, comparison,
ranking, summary and flow graph. Each is a ``DataFrame``; nothing runs until a
caller asks for rows. When several outputs are needed, :meth:`persist` keeps
their totals so that the ordered scan runs once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators import metrics, models, transitions
from touchcredit.operators.journeys import journeys_from_stats
from touchcredit.operators.prepare import conversion_flag
from touchcredit.operators.scan import DEFAULT_SEGMENT_ROWS, journey_touch_stats
from touchcredit.sources.storage import reusable


def touch_statistics(
    prepared: DataFrame,
    conversion_types: Sequence[str] | None = None,
    decays: Sequence[float] = (0.5,),
    keys: Sequence[str] = ("user_id",),
    ties: Sequence[str] = ("seq",),
    segment_rows: int = DEFAULT_SEGMENT_ROWS,
) -> DataFrame:
    """Per-touch journey statistics of prepared touches.

    Conversions are touches with positive revenue, or touches whose event type
    is in ``conversion_types`` when that is given.
    """
    touches = prepared.withColumn("is_conv", conversion_flag(conversion_types))
    return journey_touch_stats(touches, keys=keys, ties=ties, decays=decays, segment_rows=segment_rows)


@dataclass
class AttributionRun:
    """All outputs of one attribution job over prepared touches."""

    prepared: DataFrame
    model_choice: str = "both"
    decay: float = 0.5
    conversion_types: Sequence[str] | None = None
    ties: Sequence[str] = ("seq",)
    group_cols: Sequence[str] = ()
    segment_rows: int = DEFAULT_SEGMENT_ROWS

    def __post_init__(self):
        if not 0.0 <= float(self.decay) <= 1.0:
            raise ValueError(f"decay must lie between 0 and 1, got {self.decay}")
        self.models = models.models_for(self.model_choice)

    @cached_property
    def stats(self) -> DataFrame:
        return touch_statistics(
            self.prepared,
            conversion_types=self.conversion_types,
            decays=(self.decay,),
            keys=(*self.group_cols, "user_id"),
            ties=self.ties,
            segment_rows=self.segment_rows,
        )

    def persist(self) -> AttributionRun:
        """Run the ordered scan once for all the outputs that follow.

        Only the totals per channel pair are kept, a small table that every output
        but the journey lists comes from.
        """
        totals = metrics.channel_pair_totals(self.stats, self.group_cols)
        self.__dict__["stats"] = reusable(totals)
        return self

    @classmethod
    def over_totals(cls, totals: DataFrame, model_choice: str = "both") -> AttributionRun:
        """A run over the totals of another one that was persisted, which may have had
        other models. Journey lists can't be made from these."""
        run = cls(totals, model_choice)
        run.__dict__["stats"] = totals
        return run

    @cached_property
    def weights(self) -> DataFrame:
        return models.channel_weights(self.stats, self.group_cols, n_decays=1)

    @cached_property
    def credits(self) -> DataFrame:
        """Rescaled credits ``(group..., model, channel, credit, R)``."""
        return models.rescaled_credits(self.weights, self.models, self.group_cols)

    @cached_property
    def comparison(self) -> DataFrame:
        return models.model_comparison(self.credits, self.models, self.group_cols)

    @cached_property
    def ranking(self) -> DataFrame | None:
        """Ranking by markov if chosen, else last click, else none."""
        for m in ("markov", "last_click"):
            if m in self.models:
                chosen = self.credits.where(F.col("model") == m).drop("model")
                return models.channel_ranking(chosen, self.group_cols)
        return None

    @cached_property
    def summary(self) -> DataFrame:
        return metrics.journey_summary(self.stats)

    @cached_property
    def flow_edges(self) -> DataFrame:
        return transitions.flow_edges(self.stats, group_cols=self.group_cols)

    @cached_property
    def flow_nodes(self) -> DataFrame:
        return transitions.flow_nodes(self.flow_edges, self.group_cols)

    @cached_property
    def journeys(self) -> DataFrame:
        return journeys_from_stats(self.stats)
