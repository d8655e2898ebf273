"""Near duplicates and linked vectors against comparing all pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from hoopline.llm import near_dedup
from hoopline.llm.components import connected_components
from hoopline.llm.embedding_links import _comparer, codebooks, codewords_for, filters_for, link_similar_vectors, vector_directions
from hoopline.llm.near_dedup import near_duplicate_classes, probability_jaccard


def classes(nodes, linked):
    label = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {n: low if x == high else x for n, x in label.items()}
    return label


def test_near_duplicates(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = {}
    for i in range(20):
        words = rng.choices(vocabulary, k=200)
        for j in range(4):
            copy = list(words)
            for _ in range(j * 2):
                copy[rng.randrange(200)] = "edited"
            texts[10 * i + j] = " ".join(copy)
    texts |= {900: "Three short words", 901: "three short words", 902: "other short words", 903: "", 904: " ", 905: texts[0]}

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    expected = classes(texts, lambda a, b: bool(sets[a] and sets[b]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    rows = [(i, t, 7) for i, t in texts.items()] + [(906, None, 7), (0, texts[0], 7)] + [(None, texts[10 * i], 7) for i in range(20)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string, component int")).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r.class_id for r in got}
    assert {i: c for i, c in found.items() if i not in (None, 906)} == expected
    assert found[906] == 906 and found[None] is None
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_probability_jaccard(x, y):
    return sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y) for i in x if i in y)


def test_probability_jaccard():
    rng = random.Random(4)
    for _ in range(200):
        x, y = ({i: rng.choice([1, 1, 2, 50]) for i in rng.sample(range(12), rng.randrange(1, 12))} for _ in range(2))
        a, b = ((np.array(sorted(s)), np.array([s[i] for i in sorted(s)])) for s in (x, y))
        assert abs(probability_jaccard(*a, *b) - plain_probability_jaccard(x, y)) < 1e-9


def test_few_pairs_with_repeated_shingles_are_compared_exactly(monkeypatch):
    rng, compared = np.random.default_rng(5), []
    monkeypatch.setattr(near_dedup, "probability_jaccard", lambda *sets: compared.append(1) or probability_jaccard(*sets))
    sets = []
    for _ in range(150):
        # A common part of 100 shingles, one of them repeated, and 10 to 40 of its own.
        own = rng.choice(np.arange(100, 100_000, dtype=np.uint32), rng.integers(10, 40), replace=False)
        counts = np.ones(100 + len(own), np.uint32)
        counts[3] = rng.integers(2, 4)
        sets.append((np.append(np.arange(100, dtype=np.uint32), np.sort(own)), counts))
    offsets = np.cumsum([0, *(len(x) for x, _ in sets)])
    links = near_dedup.spanning_links(np.concatenate([x for x, _ in sets]), offsets, [c for _, c in sets], 0.8)
    expected = classes(range(150), lambda a, b: probability_jaccard(*sets[a], *sets[b]) >= 0.8)
    assert classes(range(150), lambda a, b: (a, b) in links) == expected
    assert 1 < len({*expected.values()}) < 150
    assert len(compared) < 500  # of 11,175 pairs


def test_components_of_paths_and_stars(spark):
    path, star = [(i, i + 1) for i in range(100, 160)], [(500, i) for i in range(400, 440)]
    edges = spark.createDataFrame([*path, *star, *star, (7, 7)], "a long, b long")
    got = sorted(tuple(r) for r in connected_components(edges).collect())
    assert got == [*((i, 100) for i in range(100, 161)), *((i, 400) for i in [*range(400, 440), 500])]


def test_near_duplicates_with_repeated_phrases(spark):
    rng = random.Random(6)
    texts = {}
    for i in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(150)]
        phrase = " the same old story again" * rng.choice([1, 3, 40, 2000])
        texts[10 * i] = " ".join(words) + phrase
        texts[10 * i + 1] = " ".join(words[: rng.choice([150, 145, 120])]) + phrase
        texts[10 * i + 2] = " ".join(words)

    def weights(text):
        words = text.split()
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    counts = {i: weights(t) for i, t in texts.items()}
    expected = classes(texts, lambda a, b: not counts[a].keys().isdisjoint(counts[b]) and plain_probability_jaccard(counts[a], counts[b]) >= 0.8)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == expected and len(set(expected.values())) < len(texts)


def test_linked_vectors(spark):
    random_ = np.random.default_rng(2)
    centres = random_.standard_normal((40, 24))
    vectors = np.concatenate([c + 0.18 * random_.standard_normal((8, 24)) for c in centres])
    vectors = np.concatenate([vectors, vectors[:3], 5 * vectors[5:6]]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 24, 1), (1003, [None] + [1.0] * 23, 1), (1004, [float("nan")] * 24, 1), (1005, [float("inf")] + [1.0] * 23, 1)]
    got = {r.vec_id: r for r in link_similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, first int")).collect()}
    assert len(got) == len(rows) + len(odd)
    degrees = linked.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= degrees).all() and found.sum() >= 0.98 * degrees.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(1000, 1006))
    assert all(got[i].kept == (got[i].component_id == i) and got[i].component_id <= i for i in range(len(rows)))


def test_every_pair_of_similar_vectors_is_found_once_however_often_they_meet():
    near, far = [1.0, 0.0, 0.1], [0.0, 1.0, 0.0]
    # Ids may be negative, far apart, or stand for two vectors; lengths may differ.
    vectors = [(2**62, near), (-5, near), (7, near), (7, [1.0, 0.1, 0.1]), (3, far), (4, near[:1])]
    rows = [{"vec_id": i, "meeting": meeting, "embedding": v} for meeting in (1, 2, 3) for i, v in vectors[:: 1 if meeting < 3 else -1]]
    schema = pa.schema([("vec_id", pa.int64()), ("meeting", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    found = [tuple(pair.values()) for batch in _comparer(0.95)(iter([pa.RecordBatch.from_pylist(rows, schema)])) for pair in batch.to_pylist()]
    assert found == [(-5, 7), (-5, 2**62), (7, 7), (7, 2**62)]
    assert not sum(batch.num_rows for batch in _comparer(0.95)(iter([pa.RecordBatch.from_pylist(rows[4:5], schema)])))


def test_vectors_near_the_threshold_share_directions_in_large_tables():
    random_, size, codewords = np.random.default_rng(3), 64, codewords_for(10_000_000)
    codes, filters = codebooks(codewords, size, 5), filters_for(codewords**4, 0.95)
    missed = 0
    for _ in range(1000):
        a, b = np.linalg.qr(random_.standard_normal((size, 2)))[0].T
        near = 0.95 * a + (1 - 0.95**2) ** 0.5 * b
        missed += not np.intersect1d(vector_directions(a, codes, filters), vector_directions(near, codes, filters)).size
    assert missed <= 10
