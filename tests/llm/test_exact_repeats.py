"""Exact repeats against a direct search, on rows made up for the test."""

import hashlib
import random

import pyarrow as pa
import pytest

from hoopline.llm import suffix_dedup
from hoopline.llm.repeats import context_rows, packed, packed_in_slices
from hoopline.llm.suffix_dedup import cutter, repeated_bytes_report
from hoopline.llm.window_dedup import repeated_windows_report


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["ab", "der", "ünd", "x", "tion", "lo,", "weg"]
    base = [" ".join(rng.choices(words, k=rng.randrange(30, 200))) for _ in range(12)]
    rows = [(i, text) for i, text in enumerate(base)]
    rows += [(20 + i, text[:150] + " neu " + text[150:]) for i, text in enumerate(base)]
    rows += [(40, "a" * 700), (41, "a" * 120), (42, "no " * 400), (43, base[0]), (44, base[0]), (45, ""), (46, None), (47, " \n\t "), (None, base[1])]
    return rows


def before(a, b) -> bool:
    return (a is None and b is not None) or (a is not None and b is not None and a < b)


def expected_bytes(rows, length):
    first = {}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    for doc, text in ordered:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i : i + length], (doc, i))
    out = []
    for doc, text in ordered:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] != (doc, i):
                cut[i : i + length] = b"\1" * length
        kept = bytes(x for x, c in zip(data, cut) if not c)
        out.append((doc, len(data), sum(cut), (b"\0" + bytes(cut)).count(b"\0\1"), hashlib.sha256(kept).hexdigest()))
    return out


def expected_windows(rows, size):
    first = {}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    texts = [(doc, (text or "").encode().split()) for doc, text in ordered]
    for doc, words in texts:
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i : i + size]), doc)
    out = []
    for doc, words in texts:
        cut = [False] * len(words)
        for i in range(len(words) - size + 1):
            if before(first[tuple(words[i : i + size])], doc):
                cut[i : i + size] = [True] * size
        kept = b" ".join(w for w, c in zip(words, cut) if not c)
        out.append((doc, len(words), sum(cut), hashlib.sha256(kept).hexdigest()))
    return out


def frame(spark, rows):
    # "anchor" and "kept" clash with names used inside.
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, anchor int, kept string").repartition(5)


def test_repeated_bytes(spark):
    rows = made_up_rows()
    got = [tuple(r) for r in repeated_bytes_report(frame(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(expected_bytes(rows, 100), key=repr)


@pytest.mark.parametrize("size", [9, 50])
def test_repeated_windows(spark, size):
    rows = made_up_rows()
    got = [tuple(r) for r in repeated_windows_report(frame(spark, rows), size).collect()]
    assert sorted(got, key=repr) == sorted(expected_windows(rows, size), key=repr)


def test_rows_that_share_an_id_are_separate_texts(spark):
    text = "one two three four five six seven eight nine ten " * 3
    rows = [(1, text), (1, text), (1, "short"), (2, text)]
    got = {(r.doc_id, r.n_bytes, r.n_removed == r.n_bytes) for r in repeated_bytes_report(frame(spark, rows)).collect()}
    assert (2, len(text), True) in got and (1, 5, False) in got and (1, len(text), True) not in got


def test_empty_table(spark):
    assert repeated_bytes_report(frame(spark, [])).count() == 0
    assert repeated_windows_report(frame(spark, [])).count() == 0


def test_many_texts_are_cut_a_few_at_a_time():
    texts = [bytes([97 + i]) * (3 << 20) for i in range(4)]
    batch = (packed(pa.array(texts)), pa.array([len(x) for x in texts]), pa.array([[0], None, None, [5]]), pa.array([[9], None, None, [6]]))
    pieces = list(cutter(whole_characters=False)(iter([batch])))
    assert [len(p) for p in pieces] == [1, 1, 1, 1]
    assert [r["kept"] for p in pieces for r in p.to_pylist()] == [texts[0][9:], texts[1], texts[2], texts[3][1:]]


def test_many_texts_are_packed_a_few_at_a_time():
    texts = pa.array(["a" * 700_000, None, "b" * 700_000, "", "c" * 700_000])
    pieces = list(packed_in_slices(iter([texts])))
    assert [len(p) for p in pieces] == [2, 2, 1]
    assert [x for p in pieces for x in p.to_pylist()] == packed(texts).to_pylist()


def test_contexts_are_compared_a_few_at_a_time(monkeypatch):
    ranked, search = [], suffix_dedup.previous_factors

    def recorded(text, *rest):
        ranked.append(len(text))
        return search(text, *rest)

    monkeypatch.setattr(suffix_dedup, "previous_factors", recorded)
    # Made-up contexts: each text stands in two documents.
    anchors = [i // 2 for i in range(8000)]
    contexts = [random.Random(a).randbytes(150) for a in anchors]
    docs, zeros = [i % 2 for i in range(8000)], [0] * 8000
    batch = context_rows(anchors, docs, zeros, [200 * a for a in anchors], [200 * a + 150 for a in anchors], contexts)
    spans = [tuple(r.values()) for b in suffix_dedup._comparer(100)(iter([batch])) for r in b.to_pylist()]
    assert spans == [(1, 0, 200 * a, 200 * a + 150) for a in range(4000)]
    assert sum(ranked) == 8000 * 150 and max(ranked) <= 1 << 18
