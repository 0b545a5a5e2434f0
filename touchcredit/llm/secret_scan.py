"""Secrets in texts: known patterns, and literals assigned to sensitive names.

Patterns find what looks like a secret by itself. The lexer reads source and
configuration syntax (``name = "literal"``, ``name: literal``, ``"name": "literal"``,
``name: type = "literal"``, ``table["name"] = "literal"``) into pairs of name and literal, follows names to the constants they stand for, and
scores each literal by how sensitive its target's name is and how random it looks.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.common import utf8_sha256
from touchcredit.sources.tables import read_table

#: Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
MIN_ASSIGNED = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: A declared type: ``str | None``, ``Optional[str]``, ``Array<string>``, ``&'static str``.
TYPE = r"""(?:&(?:'\w+[ ])?)?[A-Za-z_$][\w$.]{0,100}(?:\[[^\n="']{0,100}\]|<[^\n="']{0,100}>)?\??"""
PAIR = re.compile(
    rf"""(?<![\w$.-])(["']?)(?P<name>[A-Za-z_$][\w$.-]{{0,100}})\1(?P<keys>(?:\[[^\[\]\n]{{0,100}}\])*)(?:(?<=["'])\])?
    (?:[ \t]+string(?=[ \t]*=))?[ \t]*
    (?:[?!]?:[ \t]*(?P<type>{TYPE}(?:[ \t]*\|[ \t]*{TYPE})*)(?:[ \t]+=(?![=>])|=(?=[ \t]*["']))|:=|=>|=(?!=)|:(?!//))[ \t]*
    (?:"(?P<double>(?:[^"\\\n]|\\.)*)"|'(?P<single>(?:[^'\\\n]|\\.)*)'|(?P<bare>[^\s"'`,;(){{}}\[\]<>]+))""",
    re.VERBOSE | re.ASCII,
)
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: How sensitive a name is by its parts.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
    "credential": 0.9, "credentials": 0.9, "bearer": 0.9, "apikey": 0.9, "auth": 0.6, "key": 0.6, "private": 0.5, "signature": 0.5,
}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|null|none|true|false|undefined|change_?me|your.*|example.*|test|.*\$\{.*|<.*>|%.*%)$")
SPANS = "spans array<struct<kind:string,start:int,end:int,name:string,score:double>>"
MIN_LITERAL = 8
#: Sensitivity times randomness, both up to 1, from which a literal counts.
MIN_SCORE = 0.35
RANDOM_BITS = 40.0


class Span(NamedTuple):
    """``start`` and ``end`` count code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


def sensitivity(name: str) -> float:
    """How likely something with this name is secret, by its most telling parts."""
    parts = {p.lower() for p in NAME_PARTS.findall(name)}
    return min(1.0, sum(sorted((SENSITIVE[p] for p in parts if p in SENSITIVE), reverse=True)[:2]))


def randomness(literal: str) -> float:
    """Entropy of the literal's characters as a share of RANDOM_BITS, 1 at most."""
    n = len(literal)
    return min(1.0, -sum(c * math.log2(c / n) for c in Counter(literal).values()) / RANDOM_BITS) if n else 0.0


def _target(pair: re.Match) -> str:
    """What a pair assigns to, with its subscripts.

    In ``note: password = "literal"`` the word that looks like a type is the target.
    """
    name, declared = pair["name"] + pair["keys"], pair["type"] or ""
    return declared if declared[:1].islower() and sensitivity(declared) > sensitivity(name) else name


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost first and without overlap within a kind."""
    spans = [Span("assign", m.start(), m.end(), m[1]) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [Span("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    return spans + [Span("hex", *m.span()) for m in HEX.finditer(text)]


def literal_spans(text: str) -> list[Span]:
    """Literals whose value reaches a sensitive name, directly or through constants."""
    if "=" not in text and ":" not in text:
        return []
    constants: dict[str, tuple[str, int, int]] = {}
    best: dict[tuple[int, int], Span] = {}
    for m in PAIR.finditer(text):
        kind = m.lastgroup or "bare"
        literal, (start, end) = m[kind], m.span(kind)
        if kind == "bare" or literal.startswith("$"):
            source = literal.strip("${}").rstrip(".,")
            if source in constants:
                literal, start, end = constants[source]
        name = _target(m)
        constants[name] = (literal, start, end)
        if len(literal) < MIN_LITERAL or PLACEHOLDER.match(literal):
            continue
        score = sensitivity(name) * randomness(literal)
        if score >= MIN_SCORE and (kind != "bare" or any(c.isdigit() for c in literal)):
            best[start, end] = max(best.get((start, end), Span("literal", start, end, name, 0.0)), Span("literal", start, end, name, score), key=lambda s: s.score)
    return list(best.values())


def secret_spans(text: str) -> list[Span]:
    """All spans of a text by start, then kind. Literals within a pattern's are left out."""
    spans = sorted(pattern_spans(text), key=lambda s: s.start)
    starts, reach = [s.start for s in spans], [0, *accumulate((s.end for s in spans), max)]
    spans += [s for s in literal_spans(text) if s.end > reach[bisect_right(starts, s.start)]]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in every row of ``docs`` (doc_id, text).

    Returns doc_id and spans, an array of kind, start, end, name and score. Null and
    empty texts have no spans. Each row is scanned by itself, so repeated rows get equal
    spans. Other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in secret_spans(t.as_py() or "")] for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "spans": pa.array(spans, kind)})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SPANS}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many secrets of each kind every document has, and where they are."""
    spans = F.col("found")
    return scan_secrets(read_table(spark, base_dir, "documents")).withColumnRenamed("spans", "found").select(
        "doc_id",
        *(_count(spans, kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        utf8_sha256(_listed(F.filter(spans, lambda s: s["kind"] != "literal"))).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
