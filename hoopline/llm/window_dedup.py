"""Removing passages of words that an earlier document already holds.

Level-wise doubling: windows of half the wanted length are looked up first,
and only those that occur in several documents are extended to the full
length. One half-length window stands for each full window (the one with the
smallest hash in it, which equal windows share), so the first level handles a
small share of all windows and still misses none. See
:mod:`hoopline.llm.repeats` for how the work is spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.llm.repeats import (
    Remembered,
    Runs,
    context_rows,
    joined_spans,
    span_rows,
    unpacked,
    with_repeated_spans,
)
from hoopline.llm.suffix_dedup import merged_spans

#: Windows compared at once in a task.
_AT_ONCE = 1 << 21


def remove_repeated_windows(documents: DataFrame, words: int = 50) -> DataFrame:
    """Cut every word covered by a ``words``-word window that an earlier
    document holds.

    Words are runs of characters other than ASCII white space, compared as
    they are. Windows are judged on the input texts; repeats within one
    document stay. Returns ``document`` (the input row), its ``doc_id``, ``kept`` (the
    remaining words joined by one space), ``n_words`` and ``n_removed``. A
    null or empty text has no words; rows that share a ``doc_id`` are not
    earlier than one another.
    """
    if words < 2:
        raise ValueError("words must be at least 2")
    found = with_repeated_spans(documents, _anchor_finder(words), _context_cutter(words), _compare, between_documents=True)
    cut = F.arrow_udf(_cut, "kept string, n_words long, n_removed long")
    return found.select("document", "doc_id", cut("packed", "n_bytes", "starts", "ends").alias("cut")).select("document", "doc_id", "cut.*")


def repeated_windows_report(documents: DataFrame, words: int = 50) -> DataFrame:
    """Per document what :func:`remove_repeated_windows` removes and a SHA-256 of what it keeps."""
    return remove_repeated_windows(documents, words).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_windows_of_documents(spark, data_dir: str) -> DataFrame:
    """:func:`repeated_windows_report` over the ``documents`` table."""
    return repeated_windows_report(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _runs(hashes: np.ndarray, offsets: np.ndarray, words: int) -> Runs:
    half = (words + 1) // 2
    grams = arrays.gram_hashes(hashes, half)
    at = np.arange(len(grams))
    row = np.searchsorted(offsets, at, side="right") - 1
    start, stop, anchor = arrays.window_runs(grams, at + words <= offsets[row + 1], words - half + 1)
    row = row[start]
    return Runs(row, anchor, start - offsets[row], stop - offsets[row])


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the offsets of each text's words."""
    data, offsets = arrays.text_bytes(texts)
    starts, ends, offsets = arrays.word_spans(data, offsets)
    return arrays.span_hashes(data, starts, ends), offsets


def _anchor_finder(words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a, b in arrays.row_slices(whole.column("text")):
                batch = whole.slice(a, b - a)
                yield _runs(*_word_hashes(batch.column("text")), words).anchors_of(batch.column("doc_id"))

    return find


def _context_cutter(words: int):
    """A context holds the hashes of the full windows of its run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Remembered()
        for whole in batches:
            texts = unpacked(whole.column("packed"), whole.column("n_bytes"))
            for a, b in arrays.row_slices(texts):
                batch = whole.slice(a, b - a)
                hashes, offsets = _word_hashes(texts.slice(a, b - a))
                windows = arrays.gram_hashes(hashes, words)
                row, anchor, start, stop = _runs(hashes, offsets, words).with_anchors(batch.column("anchors"))
                anchor = anchor.view(np.int64)
                ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
                blocks, settled, contexts = windows.tobytes(), np.zeros(len(row), bool), []
                for i, (doc, s, e, o) in enumerate(zip(ids[row].tolist(), start.tolist(), stop.tolist(), offsets[row].tolist())):
                    context = blocks[8 * (o + s) : 8 * (o + e)]
                    settled[i] = seen.earlier(context, (doc, s), other_document=True)
                    if not settled[i]:
                        contexts.append(context)
                open_, end = ~settled, stop + words - 1
                yield context_rows(anchor[open_], ids[row[open_]], keys[row[open_]], start[open_], end[open_], contexts)
                row, start, end = joined_spans(row[settled], start[settled], end[settled])
                yield context_rows(arrays.mix(ids[row].view(np.uint64)).view(np.int64), ids[row], keys[row], start, end, None)

    return cut


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in arrays.whole_groups(batches, "anchor", 50_000):
        waiting = table["context"].is_valid().to_numpy()
        docs, keys, start, end = (table[c].to_numpy() for c in ("doc_id", "text_key", "start", "end"))
        yield span_rows(docs[~waiting], keys[~waiting], start[~waiting], end[~waiting])
        if not waiting.any():
            continue
        contexts = table["context"].filter(pa.array(waiting)).combine_chunks()
        hashes, borders = arrays.binary_values(contexts, np.int64)
        docs, keys, start, end = (x[waiting] for x in (docs, keys, start, end))
        row = np.repeat(np.arange(len(docs)), np.diff(borders))
        later = np.zeros(len(hashes), bool)
        parts = -(-len(hashes) // _AT_ONCE)
        for k in range(parts):  # equal windows fall into the same part
            part = np.flatnonzero(hashes % parts == k) if parts > 1 else slice(None)
            _, rank = np.unique(hashes[part], return_inverse=True)
            first = np.full(int(rank.max()) + 1 if len(rank) else 0, np.iinfo(np.int64).max)
            doc = docs[row[part]]
            np.minimum.at(first, rank, doc)
            later[part] = doc > first[rank]
        at = np.arange(len(hashes)) - borders[row] + start[row]
        opens = later & ~np.append(False, later[:-1] & (row[1:] == row[:-1]))
        closes = later & ~np.append(later[1:] & (row[1:] == row[:-1]), False)
        span = row[opens]
        length = end - start - np.diff(borders) + 1
        yield span_rows(docs[span], keys[span], at[opens], at[closes] + length[span])


def _cut(packed: pa.Array, sizes: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = []
    for data, first, last in zip(unpacked(packed, sizes).to_pylist(), starts.to_pylist(), ends.to_pylist()):
        words = data.split()  # splits at ASCII white space alone
        spans = merged_spans(first or (), last or ())
        borders = [0, *(x for span in spans for x in span), len(words)]
        kept = [w for a, b in zip(borders[::2], borders[1::2]) for w in words[a:b]]
        rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
    kept, words, removed = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())], ["kept", "n_words", "n_removed"])
