"""Standard errors of model credits, from redrawing users.

Credits come from sums over users, so a redraw needs no touches: it counts how often
each user was drawn and adds the users' sums as often. Users are redrawn whole and
with replacement. They lie in hashed blocks; how many draws fall into a block is
settled by halving the blocks again and again, which every task can do by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators import models
from touchcredit.sources.storage import reusable

#: Redraws. The standard errors themselves vary by about 1 / sqrt(2 * REDRAWS).
REDRAWS = 1000
#: Rows (one per user and channel) that a block holds, about.
BLOCK_ROWS = 10_000
SUMS = ("last", "last_value", "linear", "decay_0", "solo")
#: Spread below this share of total revenue is rounding.
ROUNDING = 1e-9


def draws_of_block(block: int, ends: np.ndarray, redraws: int, seed: int) -> np.ndarray:
    """How many of the draws fall into ``block``, for each redraw.

    Block ``i`` holds the users ``ends[i]`` to ``ends[i + 1]``. There are as many draws
    as users, and over all blocks the results add up to that.
    """
    low, high = 0, len(ends) - 1
    draws = np.full(redraws, ends[-1], np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        share = (ends[middle] - ends[low]) / max(ends[high] - ends[low], 1)
        left = np.random.default_rng([seed, low, high]).binomial(draws, share)
        if block < middle:
            high, draws = middle, left
        else:
            low, draws = middle, draws - left
    return draws


def redrawn_sums(user_sums: DataFrame, redraws: int = REDRAWS, block_rows: int = BLOCK_ROWS, seed: int = 0) -> DataFrame:
    """(redraw, channel) with the sums of ``user_sums`` over the users drawn.

    ``user_sums`` has one row per user_id and channel and is read three times. Redraw 0
    is the table as it is, every user once. The driver holds one number per block.
    """
    blocks = user_sums.count() // block_rows + 1
    placed = user_sums.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)))
    sizes = np.zeros(blocks, np.int64)
    for r in placed.groupBy("block").agg(F.count_distinct("user_id").alias("users")).collect():
        sizes[r["block"]] = r["users"]
    ends = np.r_[0, np.cumsum(sizes)]

    def redraw(group: pa.Table) -> pa.Table:
        block = group["block"][0].as_py()
        users, user = np.unique(group["user_id"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng([seed, block])
        drawn = np.ones((redraws + 1, len(users)))
        for k, n in enumerate(draws_of_block(block, ends, redraws, seed), 1):
            drawn[k] = np.bincount(rng.integers(0, len(users), n), minlength=len(users))
        values = np.column_stack([group[c].to_numpy().astype(float) for c in SUMS])
        channels = group["channel"].combine_chunks().dictionary_encode()
        codes = channels.indices.to_numpy()
        sums = [drawn[:, user[codes == c]] @ values[codes == c] for c in range(len(channels.dictionary))]
        names = pc.take(channels.dictionary, pa.array(np.repeat(np.arange(len(sums)), redraws + 1)))
        columns = {"redraw": np.tile(np.arange(redraws + 1), len(sums)), "channel": names}
        return pa.table(columns | dict(zip(SUMS, np.concatenate(sums).T, strict=True)))

    schema = "redraw long, channel string, " + ", ".join(f"{c} double" for c in SUMS)
    by_block = placed.groupBy("block").applyInArrow(redraw, schema)
    return by_block.groupBy("redraw", "channel").agg(*(F.sum(c).alias(c) for c in SUMS))


def credit_standard_errors(stats: DataFrame, redraws: int = REDRAWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(model, channel, credit, standard_error) of the four models' rescaled credits.

    The standard error is the standard deviation of the credit over redraws of users,
    each with its own number of journeys and revenue. No touches give no rows.
    """
    user_sums = reusable(models.channel_sums(stats, by=["user_id"]).select("user_id", "channel", *SUMS))
    weights = models.with_totals(redrawn_sums(user_sums, redraws, block_rows), ["redraw"])
    credits = models.rescaled_credits(weights, group_cols=["redraw"])
    again = F.when(F.col("redraw") > 0, F.col("credit"))
    found = credits.groupBy("model", "channel").agg(
        F.max(F.when(F.col("redraw") == 0, F.col("credit"))).alias("credit"),
        F.max(F.when(F.col("redraw") == 0, F.col("R"))).alias("R"),
        (F.count(again) / redraws).alias("present"),
        F.coalesce(F.avg(again), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop(again), F.lit(0.0)).alias("variance"),
    )
    # Redraws without a row for the channel gave it a credit of 0.
    present, mean = F.col("present"), F.col("mean")
    error = F.sqrt(present * F.col("variance") + present * (1 - present) * mean * mean)
    return found.select("model", "channel", "credit", F.when(error > ROUNDING * F.col("R"), error).otherwise(0.0).alias("standard_error"))
