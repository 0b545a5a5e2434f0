"""Removal-effect attribution on a first-order absorbing Markov chain.

States are START, every channel, and the absorbing CONVERSION and DROPOUT.
Transition probabilities come from counted journey edges (see
:func:`touchcredit.operators.transitions.absorbing_chain_transitions`).

``P`` is the probability of reaching CONVERSION from START. Removing channel
``c`` sends every move into ``c`` to DROPOUT; ``P_c`` is the new probability and
``1 - P_c / P`` the removal effect. Credits divide total revenue in proportion
to the effects (Anderl, Becker, von Wangenheim and Schumann, "Mapping the
customer journey", IJRM 33(3), 2016).

With ``A = I - Q`` over the transient states and ``x = A^-1 r`` the absorption
probabilities, removing ``c`` is a rank-one change of ``A``, so by the
Sherman-Morrison formula ``P_c = x_S - inv(A)[S, c] * x_c / inv(A)[c, c]``. One
inverse gives every channel's effect. The solve runs on the counted edge table,
whose size is bounded by the square of the number of channels, in one
``applyInPandas`` group per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.operators.transitions import CONVERSION, DROPOUT, START


def _removal_effect_solver():
    # Built inside a function so that Spark ships the solver to its Python
    # workers by value, without needing this package installed there.
    start, conversion, dropout = START, CONVERSION, DROPOUT

    def chain_removal_effects(transitions: pd.DataFrame) -> pd.DataFrame:
        """Removal effect per channel from ``source, target, probability`` rows.

        Plain NumPy, used inside a grouped Spark task. Returns ``channel,
        removal_effect`` for every channel among the sources and targets.
        """
        nodes = (start, conversion, dropout)
        channels = sorted(
            {s for s in transitions["source"] if s not in nodes} | {t for t in transitions["target"] if t not in nodes}
        )
        if not channels:
            return pd.DataFrame({"channel": pd.Series([], dtype=object), "removal_effect": pd.Series([], dtype=float)})
        states = [start, *channels]
        index = {s: i for i, s in enumerate(states)}
        n = len(states)
        Q = np.zeros((n, n))
        r = np.zeros(n)
        for s, t, p in zip(transitions["source"], transitions["target"], transitions["probability"]):
            if s not in index:
                continue
            if t == conversion:
                r[index[s]] += p
            elif t in index:
                Q[index[s], index[t]] += p
        inv = np.linalg.inv(np.eye(n) - Q)
        x = inv @ r
        base = x[0]
        effects = []
        for c in channels:
            j = index[c]
            p_c = base - inv[0, j] * x[j] / inv[j, j]
            effects.append(0.0 if base <= 0 else 1.0 - p_c / base)
        return pd.DataFrame({"channel": channels, "removal_effect": effects})

    return chain_removal_effects


chain_removal_effects = _removal_effect_solver()


def markov_chain_credits(
    chain_transitions: DataFrame,
    totals: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """``(group..., channel, removal_effect, credit)`` from the chain's transitions.

    ``totals`` holds ``R`` per segment (one row when there are no segment
    columns). Credits are ``R * effect / sum(effects)``; when the base
    probability or the sum of effects is 0, effects and credits are 0.0.
    """
    g = list(group_cols)
    schema = T.StructType(
        [*[chain_transitions.schema[c] for c in g],
         T.StructField("channel", T.StringType()),
         T.StructField("removal_effect", T.DoubleType())]
    )

    effects_of = _removal_effect_solver()

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = effects_of(pdf)
        for c in g:
            out[c] = pdf[c].iloc[0] if len(pdf) else None
        return out[[*g, "channel", "removal_effect"]]

    keyed = chain_transitions.select(*g, "source", "target", "probability")
    if g:
        effects = keyed.groupBy(*g).applyInPandas(solve, schema)
    else:
        effects = keyed.withColumn("_one", F.lit(1)).groupBy("_one").applyInPandas(
            lambda pdf: solve(pdf.drop(columns="_one")), schema
        )
    W = Window.partitionBy(*g) if g else Window.partitionBy()
    total = F.sum("removal_effect").over(W)
    if g:
        joined = effects.join(F.broadcast(totals.select(*g, "R")), g, "left")
    else:
        # ``totals`` is a single row: attach it through a constant key.
        joined = effects.withColumn("_one", F.lit(1)).join(
            F.broadcast(totals.select("R").withColumn("_one", F.lit(1))), "_one", "left"
        )
    effect_ok = total > 0
    return joined.select(
        *g,
        "channel",
        F.when(effect_ok, F.col("removal_effect")).otherwise(F.lit(0.0)).alias("removal_effect"),
        F.when(effect_ok, F.coalesce(F.col("R"), F.lit(0.0)) * F.col("removal_effect") / total)
        .otherwise(F.lit(0.0))
        .alias("credit"),
    )
