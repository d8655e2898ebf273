"""The stages of the pipeline, on rows made up for the test."""

import random

import pytest

from corpus_pipeline import STAGES, keep_known_languages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
stages = dict(STAGES)


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubcdfglmnrst", k=rng.randrange(2, 8))) for _ in range(words))


def frame(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in texts.items()], SCHEMA)


def texts_of(result):
    return {r.doc_id: r.text for r in result.collect()}


def test_documents_without_letters_go(spark):
    docs = frame(spark, {1: "the cat", 2: None, 3: "12 ½ ²", 4: "", 5: "and the dog"} | {i: prose(i) for i in range(10, 30)})
    kept = stages["language"](spark, docs, "")
    assert set(texts_of(kept)) == {1, 5, *range(10, 30)} and kept.columns == docs.columns
    plan = keep_known_languages(spark, docs, "").where("lang = 'en'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_one_of_each_near_duplicate_group_stays(spark):
    text = prose(1, 200)
    docs = frame(spark, {4: text, 2: text + " end", 3: "so " + text, 9: prose(2), 10: None, 11: ""})
    assert set(texts_of(stages["near_duplicates"](spark, docs, ""))) == {2, 9, 10, 11}


def test_later_copies_of_passages_are_cut(spark):
    shared = prose(8, 30)
    # é and è share their first byte, which is cut with the passage.
    docs = frame(spark, {1: "a" + shared + "é", 2: "� b" + shared + "è c", 3: "d"})
    got = texts_of(stages["repeated_text"](spark, docs, ""))
    assert got == {1: "a" + shared + "é", 2: "� b c", 3: "d"}
    plan = stages["repeated_text"](spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    # Texts are packed for each of two joins, and cut by one step.
    assert plan.count("ArrowEvalPython") == 3


def test_documents_with_benchmark_items_go(spark, workdir):
    spark.createDataFrame([(1, prose(5, 30))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = frame(spark, {1: f"{prose(6)} {prose(5, 30)} {prose(7)}", 2: prose(6), 3: None})
    assert set(texts_of(stages["benchmark_leaks"](spark, docs, workdir))) == {2, 3}


def test_the_mix_names_copies(spark):
    docs = frame(spark, {i: prose(i, 10) for i in range(40)}, "a").union(frame(spark, {i: prose(i, 10) for i in range(40, 50)}, "b"))
    rows = stages["source_mix"](spark, docs, "").collect()
    # a has 400 of 500 words and weighs 5 of 7; b gets the rest.
    words = {s: 10 * sum(r.copies for r in rows if r.source == s) for s in "ab"}
    assert words == {"a": pytest.approx(500 * 5 / 7, abs=10), "b": pytest.approx(500 * 2 / 7, abs=10)}
    assert all(1 <= r.copies <= 3 for r in rows)
