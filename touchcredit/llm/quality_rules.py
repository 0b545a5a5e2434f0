"""Quality rules: a decision list learned from labelled documents.

Each rule is a conjunction of thresholds on text statistics, such as "more than
4% of the letters are capitals and more than 0.2 symbols a word", and rejects what
fits it. Sequential covering finds the rules: grow a conjunction that covers many
bad and few good documents, prune it on documents held back, set aside what it
covers, and go on. The outcome is one Spark conditional expression.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.common import checkpointed, let, words
from touchcredit.sources.tables import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Labelled documents that rules are learned from, at most.
MAX_LABELLED = 20_000
MAX_RULES = 8
MAX_CONDITIONS = 3
#: Share of bad documents among those that a rule rejects, on documents held back.
MIN_PRECISION = 0.9
CUTS = 32

Condition = tuple[str, str, float]
Rule = list[Condition]


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of ``window`` words found twice or more."""
    starts = F.sequence(F.lit(1), F.size(tokens) - window + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, window)))

    def covered(hashed: Column) -> Column:
        placed = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            placed,
            lambda p: F.filter(
                p, lambda x, k: F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))
            ),
        )
        positions = F.sort_array(F.transform(again, lambda x: x["i"]))
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            positions,
            start,
            lambda a, i: F.struct(i.alias("last"), (a["words"] + F.least(F.lit(window), i - a["last"])).alias("words")),
            lambda a: a["words"],
        )

    found = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(tokens) > window, found).otherwise(0)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``stats``, the statistics of its whole texts."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.size(F.filter(tokens, lambda w, i: w == F.get(tokens, i - 1))).cast("long").alias("n_echoed_words"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
        )

    def line_counts(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        )

    return (
        docs.withColumn("_words", let(words(text), counts))
        .withColumn("_lines", let(lines, line_counts))
        .withColumn(
            "stats",
            F.struct(
                "_words.*",
                "_lines.*",
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
                F.regexp_count(text, F.lit(r"[!?]")).cast("long").alias("n_exclamations"),
            ),
        )
        .drop("_words", "_lines")
    )


def features(stats: Column) -> dict[str, Column]:
    """The figures that conditions compare: shares, which suit texts of any length."""
    n_words, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    return {
        "repeated_share": stats["n_repeat_words"] / n_words,
        "echoed_share": stats["n_echoed_words"] / n_words,
        "symbols_per_word": stats["n_symbols"] / n_words,
        "exclamations_per_word": stats["n_exclamations"] / n_words,
        "capital_share": stats["n_capitals"] / chars,
        "word_length": stats["word_chars"] / n_words,
        "duplicate_line_share": stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)),
    }


def fails_base(stats: Column) -> Column:
    """Too short, or too much of it repeated."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def _holds(condition: Condition, values: dict[str, Column]) -> Column:
    name, side, cut = condition
    return values[name] > cut if side == ">" else values[name] <= cut


def _fits(rule: Rule, values: dict[str, Column]) -> Column:
    fits = F.lit(True)
    for condition in rule:
        fits = fits & _holds(condition, values)
    return fits


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Bad documents covered, times the bits by which their share has grown."""
    return bad * (log2(bad / (bad + good)) - log2(all_bad / (all_bad + all_good))) if bad else 0.0


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition with the highest gain on ``rows``, and the good rows it leaves."""
    names = list(cuts)
    bins = F.array(*(sum((F.when(F.col(n) > c, 1).otherwise(0) for c in cuts[n]), F.lit(0)) for n in names))
    table: dict[int, dict[int, tuple[int, int]]] = {}
    for r in rows.select("bad", F.posexplode(bins).alias("f", "bin")).groupBy("f", "bin").agg(F.sum("bad").alias("b"), F.count("*").alias("n")).collect():
        table.setdefault(r["f"], {})[r["bin"]] = (r["b"], r["n"] - r["b"])
    best: tuple[float, Condition | None, int] = (0.0, None, 0)
    for f, counts in sorted(table.items()):
        all_bad, all_good = (sum(c[k] for c in counts.values()) for k in (0, 1))
        if not all_bad:
            continue
        low_bad = low_good = 0
        for k, cut in enumerate(cuts[names[f]]):
            low_bad, low_good = low_bad + counts.get(k, (0, 0))[0], low_good + counts.get(k, (0, 0))[1]
            for side, bad, good in ((">", all_bad - low_bad, all_good - low_good), ("<=", low_bad, low_good)):
                gain = _gain(bad, good, all_bad, all_good)
                if gain > best[0]:
                    best = (gain, (names[f], side, cut), good)
    return best[1], best[2]


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """An ordered list of rejecting rules from rows of features and ``bad`` (0 or 1).

    ``held_back`` marks the rows that prune rules and judge them. Without both good
    and bad rows there are no rules.
    """
    names = [c for c in labelled.columns if c not in ("bad", "held_back")]
    values = {n: F.col(n) for n in names}
    grid = [k / CUTS for k in range(CUTS + 1)]
    found = labelled.agg(*(F.percentile_approx(F.when(F.col("bad") == b, F.col(n)), grid, 10_000).alias(f"{n}{b}") for n in names for b in (0, 1))).first()
    # Cuts lie midway between values, to leave room on both sides.
    seen = {n: sorted({x for b in (0, 1) for x in found[f"{n}{b}"] or []}) for n in names}
    cuts = {n: [(a + b) / 2 for a, b in zip(x, x[1:], strict=False)] for n, x in seen.items()}
    rules: list[Rule] = []
    left = labelled
    while len(rules) < MAX_RULES:
        rule: Rule = []
        while len(rule) < MAX_CONDITIONS:
            condition, good = _best_condition(left.filter(~F.col("held_back") & _fits(rule, values)), cuts)
            if condition is None:
                break
            rule.append(condition)
            if not good:
                break
        if not rule:
            break
        # Prune: the shortest beginning of the rule that does best on rows held back.
        counted = left.filter("held_back").agg(
            *(F.sum(F.when(_fits(rule[:k], values) & (F.col("bad") == b), 1).otherwise(0)).alias(f"n{k}_{b}") for k in range(1, len(rule) + 1) for b in (0, 1))
        ).first()
        worth = []
        for k in range(1, len(rule) + 1):
            bad, good = counted[f"n{k}_1"] or 0, counted[f"n{k}_0"] or 0
            worth.append(((bad - good) / (bad + good) if bad + good else -1.0, -k, bad / (bad + good) if bad + good else 0.0))
        _, shortest, precision = max(worth)
        if precision < MIN_PRECISION:
            break
        rules.append(rule[: abs(shortest)])
        left = left.filter(~_fits(rules[-1], values))
    return rules


def verdict(rules: list[Rule], stats: Column) -> Column:
    """The decision list as one conditional expression: false where a rule fits."""
    values = features(stats)
    decision = F.when(fails_base(stats), False)
    for rule in rules:
        decision = decision.when(_fits(rule, values), False)
    return decision.otherwise(True)


def labelled_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules for ``docs`` (doc_id, text) from ``labels`` (doc_id, quality 0 or 1).

    Of more than ``max_labelled`` labels, those first by a hash of their id count.
    """
    sample = (
        labels.filter("doc_id is not null and quality is not null")
        .select(F.col("doc_id").alias("of"), (F.col("quality") == 0).cast("int").alias("bad"))
        .orderBy(F.xxhash64("of"), "of", "bad")
        .limit(max_labelled)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("of"))
    # Stored first: a filter on the statistics would move below the join, to all documents.
    known = checkpointed(with_statistics(known).select("of", "bad", "stats")).filter(~fails_base(F.col("stats")))
    figures = [column.alias(name) for name, column in features(F.col("stats")).items()]
    return learn_rules(known.select("bad", (F.pmod(F.xxhash64("of", F.lit("hold")), F.lit(3)) == 0).alias("held_back"), *figures))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed and kept. Null, empty and blank texts have no words and fail. Repeated
    rows and ties get equal verdicts. Other columns are ignored. Without labels only the
    base rules count; an empty table gives no rows.
    """
    rules = labelled_rules(docs, labels)
    stats = F.col("stats")
    return with_statistics(docs.select("doc_id", "text")).select(
        "doc_id",
        *(stats[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        fails_base(stats).alias("base_failed"),
        verdict(rules, stats).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject, all columns unchanged."""
    rules = labelled_rules(docs, labels)
    whole = with_statistics(docs.select("text", F.struct("*").alias("_row")))
    return whole.filter(verdict(rules, F.col("stats"))).select("_row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics of all documents, and which of them the rules keep."""
    return judged_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
