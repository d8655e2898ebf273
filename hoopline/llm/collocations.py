"""Mining word sequences that occur together more often than their parts suggest.

Phrases are counted by fingerprint, not by text. Tasks hash every n-gram of
their texts with polynomials over word hashes, add up equal fingerprints, and
shuffle only these sums with a pointer to a document that holds the phrase.
Frequent phrases alone are read back from those documents.

A phrase is no more frequent than its parts, so most phrases are ruled out
first, length by length: pairs are looked at where both words may be frequent,
and phrases of three where both pairs may be. These rough counts are by a few
bits of the fingerprint and travel as bitmaps of fixed size. In a corpus that
fills the bitmaps, more rare phrases are counted in vain, but none is lost.

Every task passes on a sum for each frequent phrase in its texts, and a larger
corpus has more frequent phrases. So the last count runs in few tasks, about two
a core: otherwise its sums would grow with the phrases times the tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.sources.storage import checkpointed, in_fewer_tasks

#: Longest phrase, in words.
LONGEST = 5
#: Length up to which phrases are ruled out before they are counted.
FILTERED = 3
#: Bits of a bitmap that tells which fingerprints may be frequent (8 MB).
FILTER_BITS = 1 << 26
#: Bits of a fingerprint that rough counts are by; fewer are shuffled faster.
_ROUGH = np.uint64((1 << 40) - 1)
#: Bytes of text hashed at once; the hashes take some thirty times the room.
_SLICE = 1 << 18
#: Fingerprints a task adds up before it passes them on.
_HELD = 500_000
#: Frequent phrases (of 24 bytes each) sent to all executors at most.
_BROADCAST_PHRASES = 200_000

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IS_GAP = _ENDS_PIECE.copy()
_IS_GAP[[0x20, 0x09]] = True
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def mine_collocations(documents: DataFrame, least_count: int = 100, covered_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts
    stand together than apart.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    breaks; words are separated by spaces and tabs, and phrases of 2 to 5
    words lie within a piece. A phrase that occurs ``a`` times is cut in two
    where ``1000 * a * n / (l * r)`` is lowest, rounded down, ``l`` and ``r``
    being the counts of its parts and ``n`` the language's number of words;
    that is its ``score``. Left out are phrases under ``least_count`` and those
    of whose occurrences a longer phrase has ``covered_percent`` or more.

    Returns ``lang``, ``rank`` (from 1; by score, count, then text), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``. A null language counts as ``und``;
    null and empty texts hold no words; repeated rows all count. An empty
    table gives an empty result.
    """
    found = checkpointed(frequent_phrases(documents, least_count))
    longer = found.where(F.col("size") > 2).select("lang", F.explode(_inner_phrases(F.split("phrase", " "))).alias("phrase"), "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = (
        _scored(found)
        .join(longer, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _inner_phrases(words: Column) -> Column:
    """All phrases of two words or more inside a phrase, without itself."""
    starts = lambda size: F.sequence(F.lit(1), F.size(words) - size + 1)
    of_size = lambda size: F.transform(starts(size), lambda i: F.array_join(F.slice(words, i, size), " "))
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), of_size))


def _scored(found: DataFrame) -> DataFrame:
    """Every phrase of two words or more at its lowest-scoring cut."""
    part = found.where(F.col("size") < LONGEST)
    cuts = (
        found.where(F.col("size") > 1)
        .select("lang", "phrase", "n", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
        .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
        .join(part.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
        .join(part.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    )
    # Products pass 64 bits, so they are decimals.
    score = F.expr("(1000BD * a * n) div (cast(l as decimal(19, 0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "n", "a").agg(lowest).select("lang", "phrase", "n", "a", "lowest.l", "lowest.r", "lowest.score")


def frequent_phrases(documents: DataFrame, least_count: int) -> DataFrame:
    """All phrases of 1 to 5 words that occur ``least_count`` times or more in
    a language: ``lang``, ``phrase``, ``size`` in words, ``count``, and the
    language's number of words ``n``."""
    lang = F.coalesce("lang", F.lit("und"))
    docs = documents.select(
        lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.hash("doc_id", "text").alias("document"), F.coalesce("text", F.lit("")).alias("text")
    )
    filters: list[bytes] = []
    for size in range(1, FILTERED + 1):
        rough = docs.select("lang_key", "text").mapInArrow(_rough_counter(size, list(filters)), "fingerprint long, count long")
        filters.append(_bitmap(rough.groupBy("fingerprint").agg(F.sum("count").alias("count")).where(F.col("count") >= least_count)))
    sums = phrase_sums(docs, filters).groupBy("fingerprint", "second").agg(F.sum("count").alias("count"), F.min("document").alias("document"))
    # A language's total has its key for a fingerprint, and 0 for the second.
    counted = checkpointed(sums.where((F.col("count") >= least_count) | (F.col("second") == 0)))
    phrases = counted.where("second <> 0")
    pointers = phrases.groupBy("document").agg(*[F.collect_list(c).alias(c) for c in ("fingerprint", "second", "count")])
    if phrases.count() <= _BROADCAST_PHRASES:
        pointers = F.broadcast(pointers)
    read = docs.join(pointers, "document").mapInArrow(_read_phrases, "lang string, phrase string, size int, count long")
    totals = counted.where("second = 0").select(F.col("fingerprint").alias("lang_key"), F.col("count").alias("n"))
    # All rows with the hash that a phrase points to are read; those that hold
    # it give it alike.
    return read.distinct().withColumn("lang_key", F.xxhash64("lang")).join(totals, "lang_key").drop("lang_key")


def phrase_sums(docs: DataFrame, filters: list[bytes]) -> DataFrame:
    """What each task counts of the phrases that ``filters`` let pass."""
    few = in_fewer_tasks(docs, per_core=2).select("lang_key", "document", "text")
    return few.mapInArrow(_counter(filters), "fingerprint long, count long, second int, document int")


def _bitmap(phrases: DataFrame) -> bytes:
    """One bit for each of ``FILTER_BITS`` classes of fingerprints: whether
    any of ``phrases`` is in it. Compressed, as it is sent to every task."""
    slot = F.col("fingerprint").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    blocks = phrases.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = bytearray(FILTER_BITS // 8)
    for row in blocks.collect():
        size = len(row.bits)
        out[(row.block - 1) * size : row.block * size] = row.bits
    return zlib.compress(out, 1)


class _Grams:
    """The words of a batch of texts and the fingerprints of its phrases."""

    def __init__(self, texts: pa.Array, lang_keys: pa.Array) -> None:
        self.data, offsets = arrays.text_bytes(texts)
        self.starts, self.ends, offsets = arrays.word_spans(self.data, offsets, _IS_GAP)
        self.row = np.repeat(np.arange(len(texts)), np.diff(offsets))
        # Rises where a text or a piece of it ends.
        self.piece = np.cumsum(_ENDS_PIECE[self.data], dtype=np.int64)[self.starts] + self.row
        own = lang_keys.to_numpy(zero_copy_only=False).view(np.uint64)[self.row]
        self.words = arrays.mix(arrays.span_hashes(self.data, self.starts, self.ends, arrays.LOWER_VALUES) ^ own)

    def of_size(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words start."""
        return np.flatnonzero(self.piece[size - 1 :] == self.piece[: len(self.piece) - size + 1])

    def fingerprints(self, size: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the phrases that start at ``at``; the
        second has 31 bits and is never 0."""
        second = arrays.gram_hashes(arrays.mix(self.words + _SECOND), size)[at]
        return arrays.gram_hashes(self.words, size)[at], (second >> np.uint64(32)).astype(np.uint32).view(np.int32) | np.int32(1)


def _maybe_frequent(grams: _Grams, size: int, filters: list[np.ndarray]) -> np.ndarray:
    """Where phrases of ``size`` words start that no filter rules out;
    ``filters`` are for phrases of one word, two words and so on."""
    at, part = grams.of_size(size), min(size, len(filters))
    if part:
        bits = filters[part - 1]
        slots = arrays.gram_hashes(grams.words, part) & np.uint64(FILTER_BITS - 1)
        frequent = (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
        for k in range(size - part + 1):
            at = at[frequent[at + k]]
    return at


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in arrays.row_slices(batch.column("text"), _SLICE):
            yield batch.slice(a, b - a)


def _rough_counter(size: int, filters: list[bytes]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, bitmaps = _Sums(), [np.frombuffer(zlib.decompress(f), np.uint8) for f in filters]
        for batch in _slices(batches):
            grams = _Grams(batch.column("text"), batch.column("lang_key"))
            at = _maybe_frequent(grams, size, bitmaps)
            yield from sums.add(arrays.gram_hashes(grams.words, size)[at] & _ROUGH, np.ones(len(at), np.int64))
        yield from sums.rest()

    return count


def _counter(filters: list[bytes]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, bitmaps = _Sums(), [np.frombuffer(zlib.decompress(f), np.uint8) for f in filters]
        for batch in _slices(batches):
            grams = _Grams(batch.column("text"), batch.column("lang_key"))
            documents = batch.column("document").to_numpy()
            keys, lang = np.unique(batch.column("lang_key").to_numpy().view(np.uint64), return_inverse=True)
            none = np.zeros(len(keys), np.int32)
            yield from sums.add(keys, np.bincount(lang[grams.row], minlength=len(keys)), none, none)
            for size in range(1, LONGEST + 1):
                at = _maybe_frequent(grams, size, bitmaps)
                first, second = grams.fingerprints(size, at)
                yield from sums.add(first, np.ones(len(at), np.int64), second, documents[grams.row[at]])
        yield from sums.rest()

    return count


class _Sums:
    """Counts by fingerprint, added up whenever ``_HELD`` have come together."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, ...]] = []

    def add(self, *part: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Take fingerprints and counts, and maybe second fingerprints and
        documents; pass all on when adding up does not make them fewer."""
        self._parts.append(part)
        if sum(len(p[0]) for p in self._parts) > _HELD:
            self._parts = [self._summed()]
            if len(self._parts[0][0]) > _HELD // 2:
                yield from self.rest()

    def _summed(self) -> tuple[np.ndarray, ...]:
        # One column at a time is put together and sorted, and its parts are let go.
        columns, self._parts = [list(x) for x in zip(*self._parts)], []
        first = np.concatenate(columns.pop(0))
        order = np.argsort(first)
        first = first[order]
        count = np.concatenate(columns.pop(0))[order]
        opens = np.append(True, first[1:] != first[:-1])[: len(first)]
        if not columns:
            at = np.flatnonzero(opens)
            return first[at], np.add.reduceat(count, at) if len(at) else count
        second = np.concatenate(columns.pop(0))[order]
        opens[1:] |= second[1:] != second[:-1]
        at = np.flatnonzero(opens)
        first, second, count = first[at], second[at], np.add.reduceat(count, at) if len(at) else count
        documents = np.concatenate(columns.pop(0))[order]
        return first, count, second, np.minimum.reduceat(documents, at) if len(at) else documents

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self._parts:
            columns = [pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in self._summed()]
            whole = pa.RecordBatch.from_arrays(columns, names=["fingerprint", "count", "second", "document"][: len(columns)])
            yield from (whole.slice(i, 100_000) for i in range(0, len(whole), 100_000))


def _read_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the phrases that the rows point to; one counts as found
    if both of its fingerprints agree with the text."""
    for batch in _slices(batches):
        langs = batch.column("lang").to_pylist()
        grams = _Grams(batch.column("text"), batch.column("lang_key"))
        wanted, second, count = (batch.column(c).flatten().to_numpy() for c in ("fingerprint", "second", "count"))
        order = np.argsort(wanted.view(np.uint64))
        wanted, second, count = wanted.view(np.uint64)[order], second[order], count[order]
        rows: list[tuple] = []
        for size in range(1, LONGEST + 1):
            at = grams.of_size(size)
            hashes, checks = grams.fingerprints(size, at)
            hashes, first = np.unique(hashes, return_index=True)
            place = np.minimum(np.searchsorted(hashes, wanted), max(len(hashes) - 1, 0))
            if not len(hashes):
                continue
            found = np.flatnonzero((hashes[place] == wanted) & (checks[first[place]] == second))
            at = at[first[place[found]]]
            for i, s, e, n in zip(grams.row[at].tolist(), grams.starts[at].tolist(), grams.ends[at + size - 1].tolist(), count[found].tolist()):
                words = grams.data[s:e].tobytes().lower().split()
                rows.append((langs[i], b" ".join(words).decode(), size, n))
        columns = list(zip(*rows)) or [(), (), (), ()]
        types = [pa.string(), pa.string(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=["lang", "phrase", "size", "count"])


def collocations_of_documents(spark, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language of ``documents``."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
