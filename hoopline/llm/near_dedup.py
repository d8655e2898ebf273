"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A signature samples the five-word shingles of a text by their counts: every
shingle starts a Poisson process whose rate is its count, each arrival goes
to a random component, and a component keeps its first arrival. Two texts
agree in a component with the probability Jaccard similarity of their counts.
Texts that agree in a whole band are candidates; candidates are linked if this
similarity, computed from all their shingles, reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.llm.blocks import block_count, meetings
from hoopline.llm.components import connected_components
from hoopline.operators.joins import broadcast_if_small
from hoopline.sources.storage import checkpointed

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 25, 5
#: Texts compared with each other in one task; larger groups take several.
BLOCK = 600
_HASH_BITS = np.uint64(52)


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The class of near duplicates each document belongs to.

    Two documents are linked if the probability Jaccard similarity of their
    five-word shingles is ``similarity`` or more. It compares how often each
    shingle occurs relative to the others; where none is repeated it is the
    Jaccard similarity of the sets. A class is everything that links reach,
    named by its smallest ``doc_id``. Returns one row per input row:
    ``doc_id`` and ``class_id``. Words are compared in lower case (A-Z);
    a text of one to four words is one shingle; a null or empty text is
    linked with nothing. Rows that share an id share a class; a null id has a
    null class, but its text links others.
    """
    # Rows without an id are told apart by their text.
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = checkpointed(
        docs.select("doc_id", F.unhex(F.md5("text")).alias("content"), "text").mapInArrow(
            _sketch, "doc_id long, content binary, bands array<long>"
        )
    )
    # Equal texts are represented by the first of them.
    firsts = sketches.where("size(bands) > 0").groupBy("content").agg(F.min("doc_id").alias("first"))
    copies = checkpointed(sketches.where("size(bands) > 0").select("doc_id", "content").join(firsts, "content").select("doc_id", "first").distinct())
    bands = sketches.join(firsts, "content").where("doc_id = first").select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    groups = connected_components(bands.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    links = _verified_links(docs, checkpointed(groups), similarity)
    classes = _named_by_ids(connected_components(links.union(copies.toDF("a", "b"))), documents)
    return (
        documents.select("doc_id")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
    )


def _named_by_ids(classes: DataFrame, documents: DataFrame) -> DataFrame:
    """``classes`` with the smallest real id as ``component`` where a row
    without an id came first."""
    without_id = broadcast_if_small(documents.where("doc_id is null").select(F.xxhash64("text").alias("node")).distinct())
    names = (
        classes.join(without_id.withColumnRenamed("node", "component"), "component")
        .join(without_id, "node", "left_anti")
        .groupBy("component")
        .agg(F.min("node").alias("name"))
    )
    return classes.join(broadcast_if_small(names), "component", "left").select("node", F.coalesce("name", "component").alias("component"))


def _verified_links(docs: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Enough links of ``similarity`` or more to connect all that are linked.

    A group of candidates is cut into blocks of about ``BLOCK`` texts, and
    every two blocks meet in a task.
    """
    sizes = groups.groupBy("component").agg(block_count(F.count(F.lit(1)), BLOCK).alias("blocks"))
    members = broadcast_if_small(groups.join(sizes, "component").withColumnRenamed("node", "doc_id"))
    return (
        docs.join(members, "doc_id")
        .mapInArrow(_shingle_sets, "doc_id long, component long, blocks int, shingles binary, counts binary")
        .select("doc_id", "shingles", "counts", F.explode(meetings(F.col("component"), F.col("doc_id"), F.col("blocks"))).alias("meeting"))
        .repartition("meeting")
        .sortWithinPartitions("meeting", "doc_id")
        .mapInArrow(_linker(similarity), "a long, b long")
    )


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every shingle, with repeats."""
    data, offsets = arrays.text_bytes(column)
    starts, ends, offsets = arrays.word_spans(data, offsets)
    words = arrays.span_hashes(data, starts, ends, arrays.LOWER_VALUES)
    grams = arrays.gram_hashes(words, SHINGLE_WORDS)
    at = np.arange(len(grams))
    row = np.searchsorted(offsets, at, side="right") - 1
    whole = at + SHINGLE_WORDS <= offsets[row + 1]
    sizes = np.diff(offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    sums = np.array([arrays.gram_hashes(words[offsets[i] : offsets[i + 1]], int(sizes[i]))[0] for i in short], np.uint64)
    return np.concatenate([row[whole], short]), np.concatenate([grams[whole], sums])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in arrays.row_slices(batch.column("text")):
            for k in range(a, b, 4000):
                yield batch.slice(k, min(4000, b - k))


def signatures(rows: np.ndarray, hashes: np.ndarray, count: int, components: int) -> np.ndarray:
    """ProbMinHash signatures of ``count`` texts from their shingles."""
    low = np.uint64((1 << 52) - 1)
    keys, weights = np.unique((rows.astype(np.uint64) << _HASH_BITS) | (hashes & low), return_counts=True)
    row, state = (keys >> _HASH_BITS).astype(np.int64), arrays.mix((keys & low) + np.uint64(1))
    element, time = state & np.uint64(0xFFFFFFFF), np.zeros(len(keys))
    unset = np.uint64(0xFFFFFFFFFFFFFFFF)
    first = np.full(count * components, unset)
    while len(row):
        state = arrays.mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights
        # A positive float's bits order as its value: time first, then the shingle.
        arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | element
        np.minimum.at(first, row * components + ((state & np.uint64(0x7FF)) * np.uint64(components) >> np.uint64(11)).astype(np.int64), arrival)
        # Later arrivals of a shingle cannot matter once every component has an earlier one.
        open_ = arrival < first.reshape(count, components).max(axis=1)[row]
        row, state, time, weights, element = (x[open_] for x in (row, state, time, weights, element))
    return (first & np.uint64(0xFFFFFFFF)).reshape(count, components)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        rows, hashes = _shingles(batch.column("text"))
        filled = np.bincount(rows, minlength=batch.num_rows) > 0
        parts = signatures(rows, hashes, batch.num_rows, BANDS * BAND_ROWS).reshape(batch.num_rows, BANDS, BAND_ROWS)
        band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
        for i in range(BAND_ROWS):
            band = arrays.mix(band * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
        offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("content"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(band[filled].ravel().view(np.int64)))],
            names=["doc_id", "content", "bands"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        rows, hashes = _shingles(batch.column("text"))
        keys, counts = np.unique((rows.astype(np.uint64) << _HASH_BITS) | (hashes >> np.uint64(12)), return_counts=True)
        borders = np.searchsorted(keys >> _HASH_BITS, np.arange(batch.num_rows + 1))
        sets = (keys >> np.uint64(20)).astype(np.uint32)
        others = [batch.column(c) for c in ("doc_id", "component", "blocks")]
        counts, spans = counts.astype(np.uint32), list(zip(borders, borders[1:]))
        packed = pa.array([sets[a:b].tobytes() for a, b in spans], pa.binary())
        # Null where no shingle is repeated.
        repeated = pa.array([counts[a:b].tobytes() if (counts[a:b] > 1).any() else None for a, b in spans], pa.binary())
        yield pa.RecordBatch.from_arrays([*others, packed, repeated], names=["doc_id", "component", "blocks", "shingles", "counts"])


def _linker(similarity: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.whole_groups(batches, "meeting", 2000):
            docs, meeting = table["doc_id"].to_numpy(), table["meeting"].to_numpy()
            values, offsets = arrays.binary_values(table["shingles"], np.uint32)
            counts = [None if c is None else np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()]
            borders = [0, *(np.flatnonzero(meeting[1:] != meeting[:-1]) + 1), len(docs)]
            found = [(a + i, a + j) for a, b in zip(borders, borders[1:]) for i, j in spanning_links(values, offsets[a : b + 1], counts[a:b], similarity)]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(docs[a]), pa.array(docs[b])], names=["a", "b"])

    return link


def probability_jaccard(a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray) -> float:
    """Chance that the first arrivals of two weighted sets are the same element."""
    elements = np.union1d(a, b)
    x, y = np.zeros(len(elements)), np.zeros(len(elements))
    x[np.searchsorted(elements, a)], y[np.searchsorted(elements, b)] = a_counts, b_counts
    # Against a shared element, others weigh by whichever side favours them more.
    order = np.argsort(y / np.maximum(x, 1e-300))
    x, y = x[order], y[order]
    ratio = y / np.maximum(x, 1e-300)
    upto = np.searchsorted(ratio, ratio, side="right")
    shared = (x > 0) & (y > 0)
    own, other = np.append(0, np.cumsum(x))[upto][shared], (y.sum() - np.append(0, np.cumsum(y))[upto])[shared]
    return float((1 / (own / x[shared] + other / y[shared])).sum())


def spanning_links(values: np.ndarray, offsets: np.ndarray, counts: list[np.ndarray | None], similarity: float) -> list[tuple[int, int]]:
    """Pairs of weighted sets whose probability Jaccard similarity is
    ``similarity`` or more, enough of them to connect all sets that such pairs connect.

    Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``, ascending and without
    repeats; its weights are ``counts[i]``, or all 1 if that is ``None``.
    """
    count, sizes = len(offsets) - 1, np.diff(offsets)
    weighted = np.array([c is not None for c in counts], bool)
    _, number = np.unique(values[offsets[0] : offsets[-1]], return_inverse=True)
    offsets = offsets - offsets[0]
    weights = np.ones(len(number), np.int64)
    for k in np.flatnonzero(weighted):
        weights[offsets[k] : offsets[k + 1]] = counts[k]
    ends = np.append(0, np.cumsum(weights))
    totals = ends[offsets[1:]] - ends[offsets[:-1]]
    owner = np.repeat(np.arange(count), sizes)

    def similar(i: int, j: int) -> bool:
        a, b = ((number[offsets[k] : offsets[k + 1]], weights[offsets[k] : offsets[k + 1]]) for k in (i, j))
        return probability_jaccard(*a, *b) >= similarity

    held = np.zeros(len(number), np.int64)  # weights in set i
    label, links = np.arange(count), []
    for i in range(count - 1):
        if not sizes[i] or (label[i + 1 :] == label[i]).all():
            continue
        own, rest = slice(offsets[i], offsets[i + 1]), slice(offsets[i + 1], None)
        held[number[own]] = weights[own]
        ours, theirs = held[number[rest]], weights[rest]
        held[number[own]] = 0
        sums = np.append(0, np.cumsum(np.minimum(ours, theirs)))
        common = np.diff(sums[offsets[i + 1 :] - offsets[i + 1]])
        union = totals[i] + totals[i + 1 :] - common
        # The similarity is common / union if no weight is repeated, and never less.
        linked = common >= similarity * union
        unsure = ~linked & (common > 0) & (weighted[i + 1 :] | weighted[i])
        if unsure.any():
            # An element of equal weight in both adds weight / union, others at most their smaller share.
            at = np.flatnonzero((ours > 0) & (ours != theirs))
            of, x, y = owner[rest][at] - i - 1, ours[at], theirs[at]
            more = np.minimum(x / totals[i], y / totals[i + 1 :][of]) - np.minimum(x, y) / union[of]
            unsure &= common / np.maximum(union, 1) + np.bincount(of, more, count - i - 1) >= similarity - 1e-9
        for j in np.flatnonzero(linked & (common > 0) | unsure) + i + 1:
            if label[j] != label[i] and (linked[j - i - 1] or similar(i, j)):
                label[label == label[j]] = label[i]
                links.append((i, int(j)))
    return links


def near_duplicates_of_documents(spark, data_dir: str) -> DataFrame:
    """The near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
