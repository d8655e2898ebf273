"""Finding stretches of text that repeat with a fixed period.

A *run* is a stretch of words in which words one period apart are equal, as
generated text and broken pages show when they repeat themselves. Runs are
found by minimizers at several scales: inside a run the smallest gram of a
window returns exactly one period later, so two neighbouring places of the
same minimizer name a period, and comparing words one period apart from there
gives the whole run. Periods too short for that are tried one by one. All
work is per text, so nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm import arrays

#: Periods up to this are tried one by one.
_SHORT = 8
_RESULT = "runs array<struct<start: long, length: long, period: long>>, kept string"


def collapse_periodic_runs(documents: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Find the runs of every text, and cut each down to its first period.

    A run is as long as its smallest period allows, and at least
    ``least_words`` words and ``least_periods`` (3 or more) periods long. Words
    are runs of characters other than ASCII white space, numbered from 0.
    Returns ``document`` (the input row), ``runs`` (``start``, ``length`` and
    ``period`` in words, by start and period) and ``kept``: the words that no
    run holds after its first period, joined by one space. Null and empty
    texts have no runs and keep an empty text; repeated rows are separate.
    """
    if least_periods < 3:
        raise ValueError("least_periods must be 3 or more")

    def collapse(texts: pa.Array) -> pa.Array:
        parts = [_collapse(texts.slice(a, b - a), least_words, least_periods) for a, b in arrays.row_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], _TYPE)

    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"))
    found = F.arrow_udf(collapse, _RESULT)
    return rows.select("document", found("document.text").alias("found")).select("document", "found.*")


def periodic_runs_report(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with the most periods (of
    equal ones the first, nulls if there is none), and digests of all runs
    and of the collapsed text."""
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")

    def stronger(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        collapse_periodic_runs(documents)
        .select("document.doc_id", "runs", "kept", F.aggregate("runs", none, stronger).alias("strongest"))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "strongest.*",
            F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("kept", 256).alias("collapsed_sha256"),
        )
    )


_TYPE = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("kept", pa.string())])


def _collapse(texts: pa.Array, least_words: int, least_periods: int) -> pa.Array:
    data, offsets = arrays.text_bytes(texts)
    starts, ends, offsets = arrays.word_spans(data, offsets)
    row, start, length, period = periodic_runs(arrays.span_hashes(data, starts, ends), offsets, least_words, least_periods)
    # How many runs repeat each word: one more from a run's second period on, one less at its end.
    changes = np.zeros(len(starts) + 1, np.int64)
    np.add.at(changes, offsets[row] + start + period, 1)
    np.add.at(changes, offsets[row] + start + length, -1)
    keep = np.cumsum(changes[:-1]) == 0
    kept = []
    for text, a, b in zip(texts.cast(pa.large_binary()).to_pylist(), offsets.tolist(), offsets[1:].tolist()):
        words = (text or b"").split()  # splits at ASCII white space alone
        if not keep[a:b].all():
            words = [words[i] for i in np.flatnonzero(keep[a:b])]
        kept.append(b" ".join(words).decode())
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(_TYPE.field("runs").type.value_type))
    borders = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(borders), runs), pa.array(kept, pa.string())], fields=list(_TYPE))


def periodic_runs(words: np.ndarray, offsets: np.ndarray, least_words: int, least_periods: int) -> tuple[np.ndarray, ...]:
    """The runs of several texts, given as numbers that stand for their words.

    Text ``i`` is ``words[offsets[i]:offsets[i + 1]]``. Returns row, start,
    length and period of each run, sorted in this order without the length.
    """
    sizes = np.diff(offsets)
    # A value of its own stands before, between and after the texts.
    borders = offsets + np.arange(len(offsets))
    values = np.insert(words, offsets, arrays.mix(np.arange(1, len(offsets) + 1, dtype=np.uint64)))
    found = [_stretches(values, p, max(least_words, least_periods * p)) for p in range(1, _SHORT + 1)]
    places, low = np.arange(len(values)), _SHORT
    seeds = []
    while True:
        # Texts too short for any period of this scale are left out.
        inside = np.repeat(np.append(sizes >= least_periods * (low + 1), False), np.append(sizes + 1, 1))
        places = places[inside[places]]
        if not len(places):
            break
        high = low * 3 // 2
        at, period = _returning_minimizers(values[places], low, high)
        seeds.append((places[at], period))
        low = high
    found.append(_extended(values, seeds, least_words, least_periods))
    start, end, period = (np.concatenate(x) for x in zip(*found))
    # A stretch found with several periods has the smallest.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    row = np.searchsorted(borders, start, side="right") - 1
    return row, start - borders[row] - 1, end - start, period


def _stretches(values: np.ndarray, period: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All stretches of ``least`` values or more with this period."""
    breaks = np.concatenate([[-1], np.flatnonzero(values[period:] != values[:-period]), [max(len(values) - period, 0)]])
    long = np.flatnonzero(np.diff(breaks) - 1 + period >= least)
    return breaks[long] + 1, breaks[long + 1] + period, np.full(len(long), period)


def _returning_minimizers(values: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose minimizer comes again after more than ``low`` and at most
    ``high`` values, and after how many.

    A gram of ``high`` values covers a whole period, so inside a run it comes
    again after one period and not before. Every run of three such periods
    holds two windows one period apart.
    """
    grams, width = arrays.gram_hashes(values, high), 2 * low + 3 - high
    if len(grams) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lowest = np.pad(arrays.sliding_minimum(grams, width), width - 1)
    # A gram is a minimizer if it is the lowest of a window that holds it.
    at = np.flatnonzero(~arrays.sliding_minimum(~lowest, width) == grams)
    at = at[np.argsort(grams[at], kind="stable")]
    step = np.diff(at)
    again = np.flatnonzero((grams[at[1:]] == grams[at[:-1]]) & (step > low) & (step <= high))
    return at[again], step[again]


def _extended(values: np.ndarray, seeds: list, least_words: int, least_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches around ``seeds``, each compared value by value."""
    found = []
    if seeds:
        at, period = (np.concatenate(x) for x in zip(*seeds))
        order = np.lexsort((at, period))
        done = (0, 0)  # period and end of the last stretch
        for i, p in zip(at[order].tolist(), period[order].tolist()):
            if done > (p, i):
                continue
            start = i - _equal_length(values[: i][::-1], values[: i + p][::-1])
            end = i + p + _equal_length(values[i:], values[i + p :])
            done = (p, end - p)
            if end - start >= max(least_words, least_periods * p):
                found.append((start, end, p))
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from their start on."""
    done, step, most = 0, 64, min(len(a), len(b))
    while done < most:
        same = a[done : min(done + step, most)] == b[done : min(done + step, most)]
        if not same.all():
            return done + int(same.argmin())
        done, step = done + len(same), step * 2
    return most
