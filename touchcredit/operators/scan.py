"""Per-touch journey statistics without building journeys.

The journeys of a user overlap: every conversion gets the user's whole history
up to its timestamp, so a user with ``m`` touches and ``k`` conversions owns up to
``m * k`` journey elements. Every model here only needs a few numbers per touch,
which this module computes with one ordered pass per user:

* ``position``: the touch's place in the user's order (timestamp, tie columns,
  channel), from 1.
* ``prefix_length``: how many of the user's touches have a timestamp at or before
  this one's. A conversion's journey is exactly that prefix of the user's order.
* ``journey_ends``: how many journeys end on this touch. The journey of a
  conversion ends on the last touch of its timestamp; a user who never converts
  has one journey ending on their last touch.
* ``journeys_containing``: how many journeys contain this touch, that is the
  number of journey ends at or after its position.
* ``linear_weight``: the sum of ``1 / n`` over the journeys that contain it, where
  ``n`` is the journey's length.
* ``decay_weight_<i>``: the sum of ``d**(n - position) / S(n)`` over those
  journeys, for the i-th decay factor ``d``.
* value versions of the two weights, with each journey's own revenue as factor.
* ``solo_ends``: journeys ending here whose channels are all the same.
* ``prev_channel``: the channel of the previous touch in the user's order.
* ``path_hash``, ``path_hash2``: with ``prefix_length``, an identifier of the
  channel sequence of the journey ending at this touch's timestamp: the XOR
  over the prefix of hashes of (channel, position).

Skew. One user may hold a large share of all rows (for example an
``anonymous`` id). Users with more than ``segment_rows`` touches are set aside and
split into time segments of about that many rows. Windows run per (user,
segment), so no window partition grows with the data; sums that cross segments
are carried through a small table with a row per segment. Segments are dealt to tasks
by range, about one to each: their rows are sorted several times within a task, so
what a task holds in memory depends on the segment size, not on the user's. A window
partition can only exceed the bound when a single moment of one user does.

Time decay. ``d**(n - position)`` overflows when factored naively. Within a
segment, touches are grouped into blocks of ``B`` rows, with ``d**-B`` at most
``2**1000`` and ``d**B`` at most ``2**-64``; each block sums its own terms
relative to its first row, and blocks after the next one are left out. The
result equals the exact sum to within about ``2**-64`` relative.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.sources.storage import reusable

DEFAULT_SEGMENT_ROWS = 100_000
# Segments of fewer rows share a task.
LEAST_TASK_ROWS = 1000
#: What a row may say about its user's touches before the given ones.
EARLIER = ("earlier_touches", "earlier_lowest", "earlier_highest", "earlier_last")
# Microseconds of the slots whose rows are counted to split heavy users: a minute.
SLOT_WIDTH = 60_000_000
# Most heavy users whose ids are broadcast; above it a shuffled join is used.
BROADCAST_ROW_LIMIT = 2_000_000
# log2 of the smallest factor kept when decays are summed block by block.
_DECAY_EXPONENT_LIMIT = 1000.0
# log2 of the relative size below which blocks after the next one are ignored.
_NEGLIGIBLE_EXPONENT = 64.0

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


def _time_number(df: DataFrame) -> Column:
    """A long that orders like ``timestamp`` and spaces values evenly in time."""
    dtype = df.schema["timestamp"].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `timestamp`)")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.datediff(F.col("timestamp"), F.lit("1970-01-01").cast("date")).cast("long")
    return F.floor(F.col("timestamp").cast("double")).cast("long")


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left key columns."""
    tmp = {k: f"__rk_{i}" for i, k in enumerate(keys)}
    r = right.select(*[F.col(c).alias(tmp.get(c, c)) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[v]) for k, v in tmp.items()])
    return left.join(r, cond, how).drop(*tmp.values())


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def decay_block_rows(d: float) -> int:
    """Rows per block for decay ``d``: the largest ``B`` with ``d**-B <= 2**1000``."""
    return max(1, int(_DECAY_EXPONENT_LIMIT / math.log2(1.0 / d)))


def shared_block_rows(decays: Sequence[float]) -> dict[float, int]:
    """A block size per decay, shared between decays where possible.

    For decay ``d`` any ``B`` with ``d**B <= 2**-64`` (blocks after the next
    one are negligible) and ``d**-B <= 2**1000`` (no overflow) works, so decays
    whose ranges overlap share one block column and one sort.
    """
    ranges = []
    for d in sorted(set(decays)):
        scale = math.log2(1.0 / d)
        hi = decay_block_rows(d)
        lo = min(hi, max(1, math.ceil(_NEGLIGIBLE_EXPONENT / scale)))
        ranges.append((d, lo, hi))
    out: dict[float, int] = {}
    group: list[tuple[float, int, int]] = []
    for item in sorted(ranges, key=lambda r: r[2]):
        if group and max(g[1] for g in group + [item]) > min(g[2] for g in group + [item]):
            size = min(g[2] for g in group)
            out.update({g[0]: size for g in group})
            group = []
        group.append(item)
    if group:
        size = min(g[2] for g in group)
        out.update({g[0]: size for g in group})
    return out


def journey_touch_stats(
    touches: DataFrame,
    keys: Sequence[str] = ("user_id",),
    ties: Sequence[str] = ("seq",),
    decays: Sequence[float] = (0.5,),
    segment_rows: int = DEFAULT_SEGMENT_ROWS,
) -> DataFrame:
    """Per-touch journey statistics (see the module docstring).

    ``touches`` needs the ``keys`` columns (the user, optionally preceded by
    segment columns such as a country), ``timestamp``, the ``ties`` columns,
    ``channel``, ``revenue`` and a boolean ``is_conv`` that marks conversions.
    Touches are ordered per key by timestamp, then ``ties``, then channel.

    With the columns ``EARLIER``, the touches go on a history that isn't given: each row
    says how many touches its user had before, their lowest and highest channel
    and the last one. Then only conversions end journeys, since more touches may
    follow, and ``path_hash`` covers the given touches alone.
    """
    keys = list(keys)
    ties = list(ties)
    decays = [float(d) for d in decays]
    for d in decays:
        if not 0.0 <= d <= 1.0:
            raise ValueError(f"decay must lie between 0 and 1, got {d}")
    base = touches.withColumns(
        {"_conv": F.col("is_conv").cast("long"), "_t": _time_number(touches)}
    )

    # Users too large for one window partition: at most (rows / segment_rows).
    heavy = reusable(base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(segment_rows)))
    n_heavy, heavy_rows = heavy.agg(F.count(F.lit(1)), F.sum("_n")).first()
    public = [c for c in touches.columns if c not in _statistics(len(decays))]
    if n_heavy == 0:
        return _ordered_statistics(base.withColumn("_seg", F.lit(0).cast("long")), False, keys, ties, decays, public)
    heavy = _maybe_broadcast(heavy.select(*keys), n_heavy)
    light = _join_keys(base, heavy, keys, "left_anti").withColumn("_seg", F.lit(0).cast("long"))
    split = _even_segments(reusable(_join_keys(base, heavy, keys, "left_semi")), keys, segment_rows)
    split = _join_keys(split, _segment_prefix_table(split, keys, ties), [*keys, "_seg"])
    # Twice as many ranges as segments, so that nearly every large segment has a task of its own.
    split = split.repartitionByRange(2 * math.ceil(heavy_rows / max(segment_rows, LEAST_TASK_ROWS)), *keys, "_seg")
    return _ordered_statistics(light, False, keys, ties, decays, public).unionByName(
        _ordered_statistics(split, True, keys, ties, decays, public)
    )


def _statistics(n_decays: int) -> list[str]:
    """Names of the statistics columns."""
    return [
        "position",
        "prefix_length",
        "user_touches",
        "user_conversions",
        "journey_ends",
        "conversion_ends",
        "dropout_ends",
        "end_revenue",
        "journeys_containing",
        "linear_weight",
        "linear_value_weight",
        *[f"decay_weight_{i}" for i in range(n_decays)],
        *[f"decay_value_weight_{i}" for i in range(n_decays)],
        "solo_ends",
        "prev_channel",
        "path_hash",
        "path_hash2",
    ]


def _even_segments(rows: DataFrame, keys: list[str], segment_rows: int) -> DataFrame:
    """``rows`` with ``_seg``, time segments of about ``segment_rows`` rows each.

    Rows are counted per slot of time, and a new segment starts whenever the
    running count passes a multiple of ``segment_rows``. So a few stray times far
    from the rest do not matter. A slot is a minute, or a single moment within minutes
    of over ``segment_rows`` rows. A segment is never larger than ``segment_rows``
    plus its last slot, so only the touches of one moment can't be divided.
    """
    timed = isinstance(rows.schema["timestamp"].dataType, (T.TimestampType, T.TimestampNTZType))
    rows = rows.withColumn("_minute", F.floor(F.col("_t") / F.lit(SLOT_WIDTH if timed else 1)).cast("long"))
    minutes = rows.groupBy(*keys, "_minute").agg((F.count(F.lit(1)) > segment_rows).alias("_crowded"))
    rows = _join_keys(rows, minutes, [*keys, "_minute"])
    rows = rows.withColumn("_slot", F.when(F.col("_crowded"), F.col("_t")).otherwise(F.col("_minute") * F.lit(SLOT_WIDTH if timed else 1)))
    before = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(_UNB, -1)
    slots = rows.groupBy(*keys, "_slot").agg(F.count(F.lit(1)).alias("_rows"))
    slots = slots.select(
        *keys, "_slot", F.floor(F.coalesce(F.sum("_rows").over(before), F.lit(0)) / F.lit(segment_rows)).cast("long").alias("_seg")
    )
    return _join_keys(rows, slots, [*keys, "_slot"]).drop("_slot", "_minute", "_crowded")


def _ordered_statistics(
    t: DataFrame, segmented: bool, keys: list[str], ties: list[str], decays: list[float], passthrough: list[str]
) -> DataFrame:
    """The statistics of rows with a segment number, which is 0 throughout unless
    users are ``segmented``; then ``t`` also has the columns of the prefix table."""
    order = [F.col("timestamp"), *[F.col(c) for c in ties], F.col("channel")]
    goes_on = EARLIER[0] in t.columns
    for c in ("_off", "_m", "_uconv", "_conv_after", "_last_seg", "_pmin", "_pmax", "_prev_last", *EARLIER):
        if c not in t.columns:
            t = t.withColumn(c, F.lit(None))

    P = Window.partitionBy(*keys, "_seg")
    wo = P.orderBy(*order)
    wt = P.orderBy("timestamp").rangeBetween(_UNB, Window.currentRow)
    G = Window.partitionBy(*keys, "_seg", "timestamp")
    a = t.withColumns(
        {
            "_pl": F.row_number().over(wo),
            "_nl": F.count(F.lit(1)).over(wt),
            "_gconv": F.sum("_conv").over(G),
            "_grev": F.sum(F.when(F.col("is_conv"), F.col("revenue")).otherwise(F.lit(0.0))).over(G),
            "_cmin": F.min("channel").over(wo.rowsBetween(_UNB, Window.currentRow)),
            "_cmax": F.max("channel").over(wo.rowsBetween(_UNB, Window.currentRow)),
            "_lag": F.lag("channel").over(wo),
            "_pcount": F.count(F.lit(1)).over(P),
            "_pconv": F.sum("_conv").over(P),
        }
    )
    earlier = F.coalesce(F.col("earlier_touches").cast("long"), F.lit(0).cast("long"))
    off = F.coalesce(F.col("_off").cast("long"), F.lit(0).cast("long")) + earlier
    position = off + F.col("_pl")
    # Order-sensitive hashes of each touch's (channel, position); their XOR
    # over a prefix identifies the prefix's channel sequence (96 bits with the
    # second hash, plus the length). Column names differ in more than case,
    # since Spark resolves names case-insensitively.
    a = a.withColumns(
        {
            "position": position,
            "prefix_length": off + F.col("_nl"),
            "user_touches": F.coalesce(F.col("_m").cast("long"), F.col("_pcount")) + earlier,
            "user_conversions": F.coalesce(F.col("_uconv").cast("long"), F.col("_pconv")),
            "_h1": F.xxhash64(F.col("channel"), position),
            "_h2": F.hash(F.col("channel"), position),
        }
    )
    upto = wo.rowsBetween(_UNB, Window.currentRow)
    at_group_end = F.col("position") == F.col("prefix_length")
    # Nulls, for segments or histories without a part before, are skipped.
    rmin = F.least("_cmin", F.col("_pmin").cast("string"), F.col("earlier_lowest").cast("string"))
    rmax = F.greatest("_cmax", F.col("_pmax").cast("string"), F.col("earlier_highest").cast("string"))
    never_converts = F.lit(False) if goes_on else F.col("user_conversions") == 0
    conversion_ends = F.when(at_group_end, F.col("_gconv")).otherwise(F.lit(0)).cast("long")
    dropout_ends = (
        F.when((F.col("position") == F.col("user_touches")) & never_converts, F.lit(1))
        .otherwise(F.lit(0))
        .cast("long")
    )
    journey_ends = conversion_ends + dropout_ends
    a = a.withColumns(
        {
            "_pre1": F.bit_xor("_h1").over(upto),
            "_pre2": F.bit_xor("_h2").over(upto),
            "conversion_ends": conversion_ends,
            "dropout_ends": dropout_ends,
            "journey_ends": journey_ends,
            "solo_ends": F.when(rmin == rmax, journey_ends).otherwise(F.lit(0)).cast("long"),
            "end_revenue": F.when(at_group_end, F.col("_grev")).otherwise(F.lit(0.0)),
            "prev_channel": F.coalesce(F.col("_lag"), F.col("_prev_last").cast("string"), F.col("earlier_last").cast("string")),
        }
    )

    # Suffix sums over positions at or after each touch, within the segment:
    # the segment's total minus the sum before the touch, on the sort order the
    # windows above already use. The subtraction loses at most a few units in
    # the last place of the segment's total, far below any credit's precision.
    before = wo.rowsBetween(_UNB, -1)
    pos = F.col("position").cast("double")

    def suffix(value: Column) -> Column:
        return F.sum(value).over(P) - F.coalesce(F.sum(value).over(before), F.lit(0))

    b = a.withColumns(
        {
            "_end1": F.max(F.when(at_group_end, F.col("_pre1"))).over(G),
            "_end2": F.max(F.when(at_group_end, F.col("_pre2"))).over(G),
            "_ends_after": suffix(F.col("journey_ends")),
            "_lin": suffix(F.col("journey_ends") / pos),
            "_vlin": suffix(F.col("end_revenue") / pos),
        }
    )
    decay_local: list[tuple[float, str | None, str | None]] = []
    sizes = shared_block_rows([d for d in decays if 0.0 < d < 1.0])
    decay_cols: dict[str, Column] = {}
    for i, d in enumerate(decays):
        if d == 0.0 or d == 1.0:
            decay_local.append((d, None, None))
            continue
        B = sizes[d]
        blk = F.floor((F.col("_pl") - 1) / F.lit(B)).cast("long")
        base_pos = off + blk * F.lit(B) + 1
        size = (F.lit(1.0) - F.pow(F.lit(d), pos)) / F.lit(1.0 - d)
        rel = F.pow(F.lit(d), pos - base_pos)
        contrib = F.col("journey_ends") / size * rel
        vcontrib = F.col("end_revenue") / size * rel
        wb = Window.partitionBy(*keys, "_seg", blk).orderBy(F.col("_pl").desc()).rowsBetween(
            _UNB, Window.currentRow
        )
        wn = P.orderBy(blk).rangeBetween(1, 1)
        back = F.pow(F.lit(d), -(pos - base_pos))
        ahead = F.pow(F.lit(d), base_pos + F.lit(B) - pos)
        td, vtd = f"_td{i}", f"_vtd{i}"
        decay_cols[td] = F.sum(contrib).over(wb) * back + F.coalesce(F.sum(contrib).over(wn), F.lit(0.0)) * ahead
        decay_cols[vtd] = F.sum(vcontrib).over(wb) * back + F.coalesce(F.sum(vcontrib).over(wn), F.lit(0.0)) * ahead
        decay_local.append((d, td, vtd))
    if decay_cols:
        b = b.withColumns(decay_cols)

    if segmented:
        # Read twice: for the sums per segment, and for the rows that they join.
        b = reusable(b)
        b = _join_keys(b, _segment_suffix_table(b, keys, decay_local), [*keys, "_seg"])
    else:
        b = b.withColumns(
            {
                "_lin_after": F.lit(None),
                "_vlin_after": F.lit(None),
                "_next_start": F.lit(None),
                "_hb1": F.lit(None),
                "_hb2": F.lit(None),
            }
        )
        for i, _ in enumerate(decay_local):
            b = b.withColumns({f"_tnext{i}": F.lit(None), f"_vtnext{i}": F.lit(None)})

    ends_after = F.coalesce(F.col("_conv_after").cast("long"), F.lit(0).cast("long")) + F.when(
        never_converts & F.col("_last_seg").isNotNull() & ~F.col("_last_seg").cast("boolean"),
        F.lit(1),
    ).otherwise(F.lit(0))
    final = {
        "journeys_containing": (F.col("_ends_after") + ends_after).cast("long"),
        "linear_weight": F.col("_lin") + F.coalesce(F.col("_lin_after").cast("double"), F.lit(0.0)),
        "linear_value_weight": F.col("_vlin") + F.coalesce(F.col("_vlin_after").cast("double"), F.lit(0.0)),
        "path_hash": F.coalesce(F.col("_hb1").cast("long"), F.lit(0).cast("long")).bitwiseXOR(F.col("_end1")),
        "path_hash2": F.coalesce(F.col("_hb2").cast("int"), F.lit(0)).bitwiseXOR(F.col("_end2")),
    }
    linear = final["linear_weight"]
    linear_value = final["linear_value_weight"]
    for i, (d, td, vtd) in enumerate(decay_local):
        if td is None:
            if d == 0.0:
                w, vw = F.col("journey_ends").cast("double"), F.col("end_revenue")
            else:
                w, vw = linear, linear_value
        else:
            carry = F.pow(F.lit(d), F.col("_next_start").cast("double") - pos)
            w = F.col(td) + F.coalesce(F.col(f"_tnext{i}").cast("double") * carry, F.lit(0.0))
            vw = F.col(vtd) + F.coalesce(F.col(f"_vtnext{i}").cast("double") * carry, F.lit(0.0))
        final[f"decay_weight_{i}"] = w
        final[f"decay_value_weight_{i}"] = vw
    out = b.withColumns(final)

    return out.select(*passthrough, *_statistics(len(decays)))


def _segment_prefix_table(heavy_rows: DataFrame, keys: list[str], ties: list[str]) -> DataFrame:
    """Per (user, segment): what earlier and later segments carry into it."""
    last = F.struct(F.col("timestamp"), *[F.col(c) for c in ties], F.col("channel"))
    seg = heavy_rows.groupBy(*keys, "_seg").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum("_conv").alias("_sconv"),
        F.min("channel").alias("_smin"),
        F.max("channel").alias("_smax"),
        F.max(last).alias("_slast"),
    )
    U = Window.partitionBy(*keys)
    W = U.orderBy("_seg")
    return seg.select(
        *keys,
        "_seg",
        F.coalesce(F.sum("_cnt").over(W.rowsBetween(_UNB, -1)), F.lit(0)).cast("long").alias("_off"),
        F.sum("_cnt").over(U).cast("long").alias("_m"),
        F.sum("_sconv").over(U).cast("long").alias("_uconv"),
        F.coalesce(F.sum("_sconv").over(W.rowsBetween(1, _UNF)), F.lit(0)).cast("long").alias("_conv_after"),
        F.lead("_seg").over(W).isNull().alias("_last_seg"),
        F.min("_smin").over(W.rowsBetween(_UNB, -1)).alias("_pmin"),
        F.max("_smax").over(W.rowsBetween(_UNB, -1)).alias("_pmax"),
        F.lag(F.col("_slast.channel")).over(W).alias("_prev_last"),
    )


def _segment_suffix_table(
    heavy_rows: DataFrame,
    keys: list[str],
    decay_local: list[tuple[float, str | None, str | None]],
) -> DataFrame:
    """Per (user, segment): suffix sums contributed by the later segments."""
    aggs = [
        F.min("position").alias("_start"),
        F.sum(F.col("journey_ends") / F.col("position").cast("double")).alias("_slin"),
        F.sum(F.col("end_revenue") / F.col("position").cast("double")).alias("_svlin"),
        F.bit_xor("_h1").alias("_sx1"),
        F.bit_xor("_h2").alias("_sx2"),
    ]
    for i, (_, td, vtd) in enumerate(decay_local):
        if td is not None:
            aggs += [
                F.max(F.when(F.col("_pl") == 1, F.col(td))).alias(f"_head{i}"),
                F.max(F.when(F.col("_pl") == 1, F.col(vtd))).alias(f"_vhead{i}"),
            ]
    seg = heavy_rows.groupBy(*keys, "_seg").agg(*aggs)
    W = Window.partitionBy(*keys).orderBy("_seg")
    cols = [
        *keys,
        "_seg",
        F.sum("_slin").over(W.rowsBetween(1, _UNF)).alias("_lin_after"),
        F.sum("_svlin").over(W.rowsBetween(1, _UNF)).alias("_vlin_after"),
        F.lead("_start").over(W).alias("_next_start"),
        F.bit_xor("_sx1").over(W.rowsBetween(_UNB, -1)).alias("_hb1"),
        F.bit_xor("_sx2").over(W.rowsBetween(_UNB, -1)).alias("_hb2"),
    ]
    nxt = []
    for i, (d, td, _) in enumerate(decay_local):
        if td is None:
            continue
        # Value of the decayed suffix sum at each segment's first row: its own
        # head plus later heads, discounted by their distance. Heads further
        # than ``cut`` rows away add less than 2**-1000 and are left out.
        cut = int(math.ceil(1100.0 / math.log2(1.0 / d)))
        wr = Window.partitionBy(*keys).orderBy("_start").rangeBetween(0, cut)
        for head, name in ((f"_head{i}", f"_dsum{i}"), (f"_vhead{i}", f"_vdsum{i}")):
            items = F.collect_list(F.struct(F.col("_start").alias("s"), F.col(head).alias("v"))).over(wr)
            seg = seg.withColumn(
                name,
                F.aggregate(
                    items,
                    F.lit(0.0),
                    lambda acc, x: acc + x["v"] * F.pow(F.lit(d), (x["s"] - F.col("_start")).cast("double")),
                ),
            )
        nxt += [
            F.lead(f"_dsum{i}").over(W).alias(f"_tnext{i}"),
            F.lead(f"_vdsum{i}").over(W).alias(f"_vtnext{i}"),
        ]
    for i, (_, td, _) in enumerate(decay_local):
        if td is None:
            nxt += [F.lit(None).cast("double").alias(f"_tnext{i}"), F.lit(None).cast("double").alias(f"_vtnext{i}")]
    return seg.select(*cols, *nxt)
