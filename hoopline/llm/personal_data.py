"""Finding personal data by strict patterns and by the words around them.

Strict patterns find the identifiers that can be told by their form alone.
These are the seeds of a search for more: the words around them are patterns
too ("reach me at", "card no."), and a pattern that mostly stands by seeds of
one kind says what an identifier of looser form is, such as a phone number
without a country code. Patterns and identifiers make up a graph that is
scored in rounds: patterns by the identifiers known so far, then identifiers
by the patterns that passed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.joins import broadcast_if_small
from hoopline.sources.storage import checkpointed

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and a look back keep long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser forms: a number in groups, and groups of hexadecimal digits.
_NUMBER = re.compile(r"[0-9(][0-9 ()./-]++")
_HEX_GROUPS = re.compile(r"(?<![0-9A-Za-z:])(?=[0-9A-Fa-f]{0,4}:)[0-9A-Fa-f:]{6,39}(?![0-9A-Za-z:])")
_DIGIT = re.compile(r"[0-9]")
#: How far the words around an identifier are read, in characters.
_AROUND = 48

_FOUND = "row long, doc_id {id}, occurrences array<struct<kind: string, start: int, end: int, seed: boolean, value: string, contexts: array<string>>>"
Span = tuple[str, int, int]


def is_card_number(digits: str) -> bool:
    """13 to 19 digits with a valid check digit (Luhn)."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    # Looking from each @ to both sides takes linear time for any text.
    at, free = text.find("@"), 0
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """Identifiers of strict form, by kind and start; those of one kind do not overlap."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and is_card_number(m.group().replace(" ", "").replace("-", "")):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_DIGIT.findall(m.group())) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def loose_spans(text: str, strict: list[Span]) -> Iterator[Span]:
    """Strings beside ``strict`` that could be identifiers, with each kind they could be."""
    at = 0
    pieces = []
    for _, start, end in sorted(strict, key=lambda s: s[1:]):
        if end > at:
            pieces += [text[at:start], "x" * (end - max(at, start))]
            at = end
    text = "".join([*pieces, text[at:]])
    for m in _NUMBER.finditer(text):
        start, end = m.start(), m.start() + len(m.group().rstrip(" ()./-"))
        digits = len(_DIGIT.findall(m.group()))
        if 7 <= digits <= 15:
            yield "phone", start, end
        if 12 <= digits <= 19:
            yield "card", start, end
    at = text.find("@")
    while at >= 0:
        left = text[max(0, at - 64) : at].rpartition(" ")[2].split()
        right = text[at + 1 : at + 256].partition(" ")[0].split()
        if left and right and text[at - 1] in _LOCAL_PART and text[at + 1] in _LOCAL_PART:
            yield "email", at - len(left[-1]), at + 1 + len(right[0].rstrip(".,;:!?)"))
        at = text.find("@", at + 1)
    for m in _HEX_GROUPS.finditer(text) if text.count(":") > 2 else ():
        if m.group().count(":") > 2:
            yield "ip", *m.span()


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before an identifier, and the words next to it on both sides."""
    before = _DIGIT.sub("0", text[max(0, start - _AROUND) : start].lower()).split()
    after = _DIGIT.sub("0", text[end : end + _AROUND].lower()).split()
    before, after = ["^", "^", *before], [*after, "$"]
    return [f"{before[-2]} {before[-1]} _", f"{before[-1]} _ {after[0]}"]


def _occurrences(text: str) -> list[dict]:
    strict = strict_spans(text)
    found = []
    for spans, seed in ((strict, True), (loose_spans(text, strict), False)):
        for kind, start, end in spans:
            value = text[start:end].lower() if kind in ("email", "ip") else "".join(_DIGIT.findall(text[start:end]))
            found.append({"kind": kind, "start": start, "end": end, "seed": seed, "value": value, "contexts": _contexts(text, start, end)})
    return found


def find_personal_data(documents: DataFrame, least_seeds: int = 10, confidence: float = 0.9, rounds: int = 3) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every text.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    ``kind``, ``start``, ``end`` (in characters, end exclusive) and ``seed``:
    whether the form alone tells the kind. The others were found by their
    context. A context names a kind if it stands by ``least_seeds`` different
    known identifiers of it, and these are the share ``confidence`` of all
    identifiers it stands by; contexts are learned in up to ``rounds`` rounds.
    A null or empty text has no spans. Repeated rows are separate, but an
    identifier counts once however often it occurs.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_occurrences(text) if text else [] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(found, _OCCURRENCES)], names=["row", "doc_id", "occurrences"])

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = _FOUND.format(id=documents.schema["doc_id"].dataType.simpleString())
    # Row numbers hold from here on, as this is computed once and stored.
    found = checkpointed(numbered.mapInArrow(find, schema))
    each = found.select("row", F.inline("occurrences"))
    known = _learned(each, least_seeds, confidence, rounds)
    span = F.struct("kind", "start", "end", F.lit(False).alias("seed"))
    more = each.where("not seed").join(broadcast_if_small(known), ["value", "kind"], "left_semi").groupBy("row").agg(F.collect_set(span).alias("more"))
    seeds = F.transform(F.filter("occurrences", lambda o: o["seed"]), lambda o: F.struct(o["kind"], o["start"], o["end"], o["seed"]))
    return found.join(broadcast_if_small(more), "row", "left").select("doc_id", F.concat(seeds, F.coalesce("more", F.array())).alias("spans"))


_OCCURRENCES = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_()), ("value", pa.string()), ("contexts", pa.list_(pa.string()))])
)


def _learned(occurrences: DataFrame, least_seeds: int, confidence: float, rounds: int) -> DataFrame:
    """``value`` and ``kind`` of identifiers that are known by their context."""
    edges = occurrences.select(F.explode("contexts").alias("context"), "value", "kind", "seed").distinct()
    # Only contexts of enough identifiers, some of them of looser form, can teach anything.
    useful = (
        edges.groupBy("context", "value")
        .agg(F.max("seed").alias("seed"))
        .groupBy("context")
        .agg(F.count(F.lit(1)).alias("values"), F.count_if("seed").alias("seeds"))
        .where((F.col("seeds") < F.col("values")) & (F.col("values") >= least_seeds))
    )
    edges = checkpointed(edges.join(useful.select("context", "values"), "context"))
    known = edges.where("seed").select("value", "kind").distinct()
    found, count = edges.where("false").select("value", "kind"), 0
    for _ in range(rounds):
        passed = (
            edges.join(known.union(found).distinct(), ["value", "kind"], "left_semi")
            .groupBy("context", "kind", "values")
            .agg(F.count_distinct("value").alias("hits"))
            .where((F.col("hits") >= least_seeds) & (F.col("hits") >= confidence * F.col("values")))
        )
        found = checkpointed(edges.where("not seed").join(passed, ["context", "kind"], "left_semi").select("value", "kind").distinct())
        before, count = count, found.count()
        if count == before:
            break
    return found


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document how many identifiers of strict form it has by kind, a
    digest of their spans, and all spans as ``kind:start:end`` by kind and start."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform("spans", lambda s: F.struct(F.array_position(order, s["kind"]).alias("k"), s["start"], s["end"], s["kind"], s["seed"]))
    rows = find_personal_data(documents).select("doc_id", F.array_sort(keyed).alias("spans")).withColumn("strict", F.filter("spans", lambda s: s["seed"]))
    counts = [F.expr(f"cast(size(filter(strict, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return rows.select("doc_id", *counts, F.sha2(_span_list("strict"), 256).alias("base_sha256"), _span_list("spans").alias("spans"))


def _span_list(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_of_documents(spark, data_dir: str) -> DataFrame:
    """:func:`personal_data_report` over the ``documents`` table."""
    return personal_data_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
