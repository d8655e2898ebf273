"""Finding passages that already stand earlier in the corpus.

Both exact passage removers share this flow, which never gathers a document
group or the corpus in one place:

1. Every window of the wanted length has an *anchor*, the short gram with the
   smallest hash in it. Equal windows have equal anchors, so only windows
   whose anchor occurs again can be repeated. Neighbouring windows mostly
   share their anchor, so one row stands for a whole run of them
   (:func:`hoopline.llm.arrays.window_runs`); anchors are counted with partial
   sums.
2. Each run of windows with a repeated anchor is cut out as a *context*.
   Contexts that an earlier place in the same task already showed are settled
   there, so a group of copies sends one context a task through the shuffle.
3. The other contexts meet the contexts of the same anchor and are compared
   exactly as the calling operator does it.
4. The spans found are gathered by document and cut out of its text.

Documents are ordered by ``doc_id``; a null id counts as the smallest. Rows
that share an id are separate texts, none of them earlier than the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm import arrays

#: Stands for a null id while documents are compared.
NULL_ID = -(2**63)

#: Contexts a task remembers to settle copies before the shuffle.
REMEMBERED = 200_000

CONTEXTS = pa.schema(
    [("anchor", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("context", pa.binary())]
)
SPANS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_CONTEXTS = "anchor long, doc_id long, text_key int, start int, end int, context binary"
_SPANS = "doc_id long, text_key int, start int, end int"


def packed(texts: pa.Array) -> pa.Array:
    """Each text compressed; null for an empty one."""
    return pa.array([pa.compress(x.as_buffer(), codec="zstd", asbytes=True) if x.is_valid and len(x.as_buffer()) else None for x in texts.cast(pa.binary())], pa.binary())


def packed_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """:func:`packed` for a column of texts, about 1 MB of them at a time."""
    for texts in batches:
        for a, b in arrays.row_slices(texts):
            yield packed(texts.slice(a, b - a))


def unpacked(column: pa.Array, sizes: pa.Array) -> pa.Array:
    """The texts of a ``packed`` column as bytes; the rows of empty ones are empty."""
    return pa.array([pa.decompress(x.as_buffer(), n, codec="zstd", asbytes=True) if x.is_valid else b"" for x, n in zip(column, sizes.to_pylist())], pa.large_binary())


def keyed_documents(documents: DataFrame) -> DataFrame:
    """``document`` (the row as it came), its id without nulls, a hash that
    tells apart texts that share an id, and the text as bytes in ``packed``
    form of ``n_bytes``, which halves what is shuffled."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    return documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document")).select(
        "document",
        F.coalesce(F.col("document.doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"),
        F.hash(text).alias("text_key"),
        F.arrow_udf(packed_in_slices, "binary")(F.col("document.text")).alias("packed"),
        F.coalesce(F.octet_length("document.text"), F.lit(0)).alias("n_bytes"),
    )


def with_repeated_spans(
    documents: DataFrame, find_anchors: Callable, cut_contexts: Callable, compare: Callable, between_documents: bool
) -> DataFrame:
    """:func:`keyed_documents` with the lists ``starts`` and ``ends`` of the
    spans that ``compare`` found to stand earlier too (null if none).

    Both joins take the same columns of the documents, so texts are shuffled
    once as long as the caller reads ``doc_id`` and not ``document``.

    ``between_documents``: only matches with another document count.
    """
    docs = keyed_documents(documents)
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), "text")
    anchors = texts.mapInArrow(find_anchors, "anchor long, doc_id long")
    counted = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("places")
    )
    repeated = counted.where("first < last" if between_documents else "places > 1").select("anchor")
    seeds = anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    contexts = (
        docs.join(seeds, "doc_id", "left")
        .where("anchors is not null")
        .select("doc_id", "text_key", "packed", "n_bytes", "anchors")
        .mapInArrow(cut_contexts, _CONTEXTS)
    )
    spans = (
        contexts.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(compare, _SPANS)
        .groupBy("doc_id", F.col("text_key").alias("span_key"))
        .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("span_key", F.struct("starts", "ends")))).alias("spans"))
    )
    found = docs.join(spans, "doc_id", "left").withColumn("found", F.col("spans")[F.col("text_key")])
    return found.select("document", F.nullif("doc_id", F.lit(NULL_ID)).alias("doc_id"), "packed", "n_bytes", "found.starts", "found.ends")


def context_rows(anchors, doc_ids, text_keys, starts, ends, contexts: list[bytes] | None) -> pa.RecordBatch:
    """Contexts to compare, or (without ``contexts``) spans already settled."""
    numbers = [pa.array(x).cast(t.type) for x, t in zip((anchors, doc_ids, text_keys, starts, ends), CONTEXTS)]
    return pa.RecordBatch.from_arrays([*numbers, pa.nulls(len(starts), pa.binary()) if contexts is None else pa.array(contexts, pa.binary())], schema=CONTEXTS)


def span_rows(doc_ids, text_keys, starts, ends) -> pa.RecordBatch:
    """Spans to remove from documents."""
    return pa.RecordBatch.from_arrays([pa.array(x).cast(t.type) for x, t in zip((doc_ids, text_keys, starts, ends), SPANS)], schema=SPANS)


def joined_spans(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each group that overlap or touch, joined; they come sorted by
    group and start, and those of a group have about the same length."""
    if not len(group):
        return group, start, end
    opens = np.append(True, (group[1:] != group[:-1]) | (start[1:] > end[:-1]))
    closes = np.append(opens[1:], True)
    return group[opens], start[opens], end[closes]


class Runs(NamedTuple):
    """Runs of windows in a batch of texts: the row of each, its anchor, where
    its first window starts in the text, and where the run stops."""

    row: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def anchors_of(self, doc_ids: pa.Array) -> pa.RecordBatch:
        ids = doc_ids.to_numpy(zero_copy_only=False)[self.row]
        return pa.RecordBatch.from_arrays([pa.array(self.anchor.view(np.int64)), pa.array(ids)], names=["anchor", "doc_id"])

    def with_anchors(self, anchors: pa.Array) -> Runs:
        """The runs whose anchor is in their row's list."""
        sizes = pc.list_value_length(anchors).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(anchors)), sizes).astype(np.uint64)
        listed = arrays.mix(row) ^ anchors.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        wanted = np.isin(arrays.mix(self.row.astype(np.uint64)) ^ self.anchor, listed)
        return Runs(*(x[wanted] for x in self))


class Remembered:
    """Contexts seen in this task, with the earliest place of each."""

    def __init__(self) -> None:
        self._places: dict[bytes, tuple[int, int]] = {}

    def earlier(self, digest: bytes, place: tuple[int, int], other_document: bool) -> bool:
        """Whether the context stood at an earlier place (in an earlier
        document, if ``other_document``); remembers it otherwise."""
        known = self._places.get(digest)
        if known is not None and (known[0] < place[0] if other_document else known < place):
            return True
        if known is None or place < known:
            if len(self._places) >= REMEMBERED:
                self._places.clear()
            self._places[digest] = place
        return False
