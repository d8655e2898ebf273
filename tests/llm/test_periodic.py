"""Periodic runs against a direct search, on rows made up for the test."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from hoopline.llm.periodic import collapse_periodic_runs, periodic_runs, periodic_runs_report


def expected_runs(words, least=24):
    """Every maximal stretch with its smallest period, by trying all periods."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, 3 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def made_up_texts():
    rng = random.Random(5)
    texts = []
    for i in range(250):
        words = rng.choices("abcdefgh" if i % 3 else "ab", k=rng.randrange(0, 60))
        for _ in range(rng.randrange(0, 4)):
            period = rng.choices(["x", "yy", "é", "a", "b"] + [str(k) for k in range(40)], k=rng.choice([1, 2, 3, 7, 8, 9, 11, 12, 13, 18, 19, 26, 40, 61, 90]))
            whole = period * 6
            words += whole[: rng.randrange(len(period), len(whole))] + rng.choices("abc", k=rng.randrange(0, 9))
        texts.append(" ".join(words))
    return texts


def test_runs_of_many_texts_at_once():
    texts = [t.split() for t in made_up_texts()] + [["no"] * 5000, ["a", "b"] * 12, ["a"] * 23, []]
    number = {w: i + 1 for i, w in enumerate(sorted({w for t in texts for w in t}))}
    words = np.array([number[w] for t in texts for w in t], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    offsets = np.cumsum([0] + [len(t) for t in texts])
    row, start, length, period = periodic_runs(words, offsets, 24, 3)
    got = list(zip(row.tolist(), start.tolist(), length.tolist(), period.tolist()))
    assert got == [(i, *run) for i, t in enumerate(texts) for run in expected_runs(t)]
    assert len(got) > 120


def test_report(spark):
    texts = [*made_up_texts(), None, "", " \n\t ", "so " * 100_000, "one\x0btwo  three"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "so " * 30, "y"), (1, texts[1], "z")]
    # "runs" clashes with a column of the result.
    got = periodic_runs_report(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    expected = []
    for i, text, _ in rows:
        words = (text or "").encode().split()
        runs = [(0, len(words), 1)] if len(words) > 99_999 else expected_runs(words)
        repeated = {k for s, n, p in runs for k in range(s + p, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = b" ".join(w for k, w in enumerate(words) if k not in repeated)
        expected.append((i, len(runs), *best, 1000 * best[1] // best[2] if runs else None, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_rows_keep_their_columns(spark):
    frame = spark.createDataFrame([(1, "la " * 30, "k")], "doc_id long, text string, kept string")
    row = collapse_periodic_runs(frame).first()
    assert (row.document.kept, row.kept, [tuple(r) for r in row.runs]) == ("k", "la", [(0, 30, 1)])
    assert periodic_runs_report(frame.where(F.lit(False))).count() == 0
