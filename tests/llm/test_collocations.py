"""Collocations against a direct count, on rows made up for the test."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np

from hoopline.llm import collocations
from hoopline.llm.collocations import mine_collocations, phrase_sums


def expected(rows, least, percent, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang in total:
        frequent = {p: a for (g, p), a in counts.items() if g == lang and len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        found = []
        for p, a in frequent.items():
            if p in longer and 100 * longer[p] >= percent * a:
                continue
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        found.sort()
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(found[:top])]
    return out


def made_up_rows():
    rng = random.Random(9)
    rows = []
    for i in range(400):
        words = rng.choices(["New", "york", "city", "is", "the", "Äpfel", "äpfel", "of", "a", "\x1cb", "x y"], k=rng.randrange(0, 40))
        for _ in range(3):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["in New York City", "as a matter of fact we", "the  \tend", "end. Of"]))
        rows.append((i // 2, rng.choice(["en", "de", None, "und"]), rng.choice([" ", "  ", ", ", "\n"]).join(words[:5]) + " " + " ".join(words[5:]), 1))
    return rows + [(1, "en", None, 1), (2, "fr", "", 1), (3, None, " . ,", 1), (None, "en", "New York", 1), (7, "xx", "so it " * 30_000, 1)] + rows[:30]


def test_against_a_direct_count(spark):
    rows = made_up_rows()
    # "count" clashes with a name used inside.
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string, count int").repartition(4)
    for least, percent, top in ((20, 100, 2000), (12, 70, 15)):
        want = expected([r[1:3] for r in rows], least, percent, top)
        got = [tuple(r) for r in mine_collocations(frame, least, percent, top).collect()]
        assert sorted(got) == sorted(want) and len(got) > 20


def test_without_documents(spark):
    assert mine_collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0


def test_texts_in_many_parts_give_few_sums_of_a_phrase(spark):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(1000).selectExpr("1L as lang_key", "int(id) as document", "'so it goes' as text").repartition(10 * cores)
    sums = phrase_sums(docs, []).where("second <> 0").groupBy("fingerprint").agg({"count": "sum", "*": "count"}).collect()
    assert len(sums) == 6 and all(r["sum(count)"] == 1000 and r["count(1)"] <= 2 * cores for r in sums)


def test_adding_up_takes_little_more_memory_than_the_sums():
    rng, sums = np.random.default_rng(2), collocations._Sums()
    rows, total = 0, 0
    tracemalloc.start()
    for _ in range(30):
        keys = rng.integers(0, 1 << 60, 100_000).astype(np.uint64)
        for batch in sums.add(keys, np.ones(len(keys), np.int64), keys.astype(np.int32) | 1, np.zeros(len(keys), np.int32)):
            rows, total = rows + batch.num_rows, total + sum(batch["count"].to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    for batch in sums.rest():
        rows, total = rows + batch.num_rows, total + sum(batch["count"].to_pylist())
    assert rows == total == 3_000_000
    assert peak < 100_000_000
