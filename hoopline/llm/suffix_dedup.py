"""Removing byte strings that already stand earlier, by suffix arrays.

The text around places that may repeat is sorted by suffix in each task, and
the longest-previous-factor array of the suffixes tells which of their bytes
stand earlier too. See :mod:`hoopline.llm.repeats` for how the places are
found and spread.
"""

from __future__ import annotations

import hashlib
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

_GRAM = 20
_PIECE = 1 << 16
#: Most suffixes that can be ranked at once: a position and two ranks fit in 64 bits.
_BITS = 20
#: Bytes of context compared at once, in whole groups; a suffix takes over 100 bytes meanwhile.
_AT_ONCE = 1 << 18


def remove_repeated_bytes(documents: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in
    the same one. Strings are compared on the input texts, overlaps count, and
    the first copy stays whole. Returns ``document`` (the input row), its
    ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal
    removed runs). A null or empty text gives empty bytes and zeros; rows that
    share a ``doc_id`` are not earlier than one another. With
    ``whole_characters``, what is left of characters cut in half is removed
    too, so ``kept`` is UTF-8 text.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"length must be at least {2 * _GRAM} bytes")
    found = with_repeated_spans(
        documents, _anchor_finder(length), _context_cutter(length), _comparer(length), between_documents=False
    )
    cut = F.arrow_udf(cutter(whole_characters), "kept binary, n_removed long, n_spans long")
    found = found.withColumn("cut", cut("packed", "n_bytes", "starts", "ends"))
    return found.select("document", "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), "cut.*")


def repeated_bytes_report(documents: DataFrame, length: int = 100) -> DataFrame:
    """Per document what :func:`remove_repeated_bytes` removes and a SHA-256 of what it keeps."""
    return remove_repeated_bytes(documents, length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_bytes_of_documents(spark, data_dir: str) -> DataFrame:
    """:func:`repeated_bytes_report` over the ``documents`` table."""
    return repeated_bytes_report(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    found = []
    for at in range(0, len(data), _PIECE):
        grams = arrays.gram_hashes(arrays.BYTE_VALUES[data[at : at + _PIECE + length - 1]], _GRAM)
        places = np.arange(at, at + len(grams))
        row = np.searchsorted(offsets, places, side="right") - 1
        start, stop, anchor = arrays.window_runs(grams, places + length <= offsets[row + 1], length - _GRAM + 1)
        row = row[start]
        found.append((row, anchor, start + at - offsets[row], stop + at - offsets[row]))
    return Runs(*map(np.concatenate, zip(*found))) if found else Runs(*(np.zeros(0, t) for t in (int, np.uint64, int, int)))


def _anchor_finder(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a, b in arrays.row_slices(whole.column("text")):
                batch = whole.slice(a, b - a)
                yield _runs(*arrays.text_bytes(batch.column("text")), length).anchors_of(batch.column("doc_id"))

    return find


def _context_cutter(length: int):
    """A context is the text that its run of windows covers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Remembered()
        parts = (whole.slice(a, b - a) for whole in batches for a, b in arrays.slices_of(whole.column("n_bytes")))
        for batch in parts:
            data, offsets = arrays.text_bytes(unpacked(batch.column("packed"), batch.column("n_bytes")))
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
            row, anchor, start, stop = _runs(data, offsets, length).with_anchors(batch.column("anchors"))
            anchor = anchor.view(np.int64)
            end, base, text = stop + length - 1, offsets[row], data.tobytes()
            settled, contexts = np.zeros(len(row), bool), []
            for i, (doc, s, e, o) in enumerate(zip(ids[row].tolist(), start.tolist(), end.tolist(), base.tolist())):
                context = text[o + s : o + e]
                settled[i] = seen.earlier(hashlib.blake2b(context, digest_size=16).digest(), (doc, s), other_document=False)
                if not settled[i]:
                    contexts.append(context)
            open_ = ~settled
            yield context_rows(anchor[open_], ids[row[open_]], keys[row[open_]], start[open_], end[open_], contexts)
            row, start, end = joined_spans(row[settled], start[settled], end[settled])
            yield context_rows(arrays.mix(ids[row].view(np.uint64)).view(np.int64), ids[row], keys[row], start, end, None)

    return cut


def previous_factors(text: np.ndarray, room: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Which suffixes of ``text`` have a longest previous factor of ``depth``
    bytes or more.

    ``room`` tells how many bytes each suffix has, and ``places`` orders them.
    Suffixes are sorted by their first five bytes, and the sorted ranks are
    doubled until they span the depth. In that suffix array, with equal ranks
    ordered by place, the previous smaller place of a suffix that repeats lies
    in its own run of equal ranks, and no next smaller place shares as many
    bytes; so a suffix has an earlier match unless it is the first of its run.
    """
    words = np.zeros(len(text) + 8, np.uint64)
    words[: len(text)] = text
    span, rank = 5, words[: len(text)].copy()
    for i in range(1, span):
        rank = (rank << np.uint64(8)) | words[i : i + len(text)]
    mask, bits = np.uint64((1 << _BITS) - 1), np.uint64(_BITS)
    index = np.flatnonzero(room >= span)
    while True:
        order = np.sort((rank[index] << bits) | index.astype(np.uint64))
        new = np.zeros(len(order), np.uint64)
        new[1:] = np.cumsum((order[1:] >> bits) != (order[:-1] >> bits))
        rank[(order & mask).astype(np.int64)] = new
        if span == depth:
            break
        step = min(span, depth - span)
        span += step
        index = np.flatnonzero(room >= span)
        rank[index] = (rank[index] << bits) | rank[index + step]
    out = np.zeros(len(text), bool)
    out[index] = _after_first(rank[index].astype(np.int64), places[index])
    return out


def _after_first(rank: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which entries share their rank with an entry of a smaller place."""
    first = np.full(int(rank.max()) + 1 if len(rank) else 0, np.iinfo(np.int64).max)
    np.minimum.at(first, rank, places)
    return places > first[rank]


def _previous_factors_of_many(text: np.ndarray, room: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """:func:`previous_factors` for text too large to rank at once: suffixes
    are sorted class by class, equal ones being in the same class."""
    out, classes = np.zeros(len(text), bool), -(-len(text) // _AT_ONCE)
    views = np.lib.stride_tricks.sliding_window_view(text, depth)
    of_class = np.zeros(len(views), np.int32)
    for i, factor in enumerate((1, 3, 7, 31, 127, 8191, 131, 523)):
        of_class += text[i : i + len(views)] * np.int32(factor)
    of_class %= classes
    of_class[room[: len(views)] < depth] = -1
    for k in range(classes):
        index = np.flatnonzero(of_class == k)
        strings = np.ascontiguousarray(views[index]).view(f"V{depth}").ravel()
        order = np.argsort(strings, kind="stable")
        new, rank = np.zeros(len(index), np.int64), np.empty(len(index), np.int64)
        strings = strings[order]
        new[1:] = np.cumsum(strings[1:] != strings[:-1])
        rank[order] = new
        out[index] = _after_first(rank, places[index])
    return out


def _comparer(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.whole_groups(batches, "anchor", 5000):
            waiting = table["context"].is_valid().to_numpy()
            docs, keys, start, end, anchor = (table[c].to_numpy() for c in ("doc_id", "text_key", "start", "end", "anchor"))
            yield span_rows(docs[~waiting], keys[~waiting], start[~waiting], end[~waiting])
            docs, keys, start, end, anchor = (x[waiting] for x in (docs, keys, start, end, anchor))
            text, offsets = arrays.binary_values(table["context"].filter(pa.array(waiting)), np.uint8)
            groups = np.append(np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])), len(docs)) if len(docs) else [0]
            low = 0
            while low < len(docs):
                high = groups[max(np.searchsorted(offsets[groups], offsets[low] + _AT_ONCE, side="right") - 1, np.searchsorted(groups, low) + 1)]
                part, sizes = slice(low, high), np.diff(offsets[low : high + 1])
                inside = np.arange(sizes.sum()) - np.repeat(offsets[low:high] - offsets[low], sizes)
                _, rank = np.unique(docs[part], return_inverse=True)
                places = np.repeat((rank.astype(np.int64) << 32) + start[part], sizes) + inside
                room = np.repeat(sizes, sizes) - inside
                search = previous_factors if len(inside) <= 1 << _BITS else _previous_factors_of_many
                found = np.pad(search(text[offsets[low] : offsets[high]], room, places, length), 1)
                first, stop = np.flatnonzero(found[1:] & ~found[:-1]), np.flatnonzero(found[:-1] & ~found[1:])
                row = np.searchsorted(offsets, first + offsets[low], side="right") - 1
                at = start[row] + first + offsets[low] - offsets[row]
                yield span_rows(docs[row], keys[row], at, at + stop - first + length - 1)
                low = high

    return compare


def merged_spans(starts, ends) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted(zip(starts, ends)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def cutter(whole_characters: bool):
    """Cuts the spans given for each packed text out of it."""

    def cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # Texts are unpacked 1 MB at a time, however many rows come at once.
            for a, b in arrays.slices_of(batch[1]):
                yield _cut(*(column.slice(a, b - a) for column in batch), whole_characters)

    return cut


def _cut(packed: pa.Array, sizes: pa.Array, starts: pa.Array, ends: pa.Array, whole_characters: bool) -> pa.Array:
    rows = []
    for data, first, last in zip(unpacked(packed, sizes).to_pylist(), starts.to_pylist(), ends.to_pylist()):
        spans = merged_spans(first or (), last or ())
        borders = [0, *(x for span in spans for x in span), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))
        if whole_characters:
            kept = kept.decode("utf-8", "ignore").encode()
        rows.append((kept, len(data) - len(kept), len(spans)))
    kept, removed, spans = zip(*rows)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])
