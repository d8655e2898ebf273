"""Languages, mixing, benchmark items, archives, licences and token totals,
on rows made up for the test."""

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from hoopline.llm.decontamination import find_leaked_items
from hoopline.llm.language import document_languages, identify_language, train_language_model
from hoopline.llm.licenses import HEADERS, scan_licenses, standard_templates
from hoopline.llm.mixing import mix_sources, source_targets
from hoopline.llm.token_totals import commit_batch, count_tokens, token_totals
from hoopline.llm.warc import read_warc, write_warc


def test_held_out_languages(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    true = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    rows = document_languages(spark, f"{data_root}/sf0.01").collect()
    held_out = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held_out} == {i for i in true if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.lang_pred == true[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows)


def test_targets_share_what_is_cut_off(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 200), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (5.0, 2.0, 1.0), 3).collect()}
    # a stops at 30; b and c share the other 1180 by 2 to 1.
    assert got == pytest.approx({"a": 30, "b": 1180 * 2 / 3, "c": 1180 / 3, None: 0})


def plain_targets(sizes, weights, most):
    """Share by weight; sources over their limit stop there, until none is over."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        level = rest / sum(weight[s] for s in order if s not in full) if len(full) < len(order) else 0
        over = {s for s in order if s not in full and weight[s] * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in order}
        full |= over


def test_targets_of_sources_that_fill_up_together(spark):
    rng = random.Random(3)
    cases = [{"a": 50, None: 20}, {None: 7}, {"a": 0, "b": 0}, *[{s: rng.choice([0, 10, 25, 50, 400]) for s in rng.sample(["a", "b", "c", "d", None], 4)} for _ in range(8)]]
    for sizes in cases:
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        assert {r.source: r.target for r in source_targets(rows, (5.0, 2.0, 1.0), 3).collect()} == pytest.approx(plain_targets(sizes, (5.0, 2.0, 1.0), 3))


def test_languages_of_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "the dog", "en")]
    odd = [(10, None), (11, ""), (12, "½ ² Ⅷ 42"), (13, "der hund"), (14, "x²"), (15, "cat " * 200_000)]
    frame = spark.createDataFrame(odd, "doc_id long, text string")
    found = lambda model: {r.doc_id: tuple(r.found) for r in frame.select("doc_id", identify_language(F.col("text"), model).alias("found")).collect()}
    got = found(train_language_model(spark.createDataFrame(rows, schema)))
    assert [got[i][0] for i in (10, 11, 12, 13, 15)] == ["und", "und", "und", "de", "en"] and got[14][0] != "und"
    for labelled in ([], [(1, None, "en"), (2, "the", None)]):
        assert set(found(train_language_model(spark.createDataFrame(labelled, schema))).values()) == {("und", 0.0)}


def test_mix_takes_about_the_target(spark):
    rows = [(i, " ".join(["word"] * (i % 17)), "ab"[i % 2] if i % 5 else None, 1) for i in range(3000)] + [(1, None, "a", 1)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, draw int"))
    got = mixed.select("document.doc_id", "document.source", "size", "target", "taken").collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    for source in ("a", "b", None):
        part = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in part) - part[0].target) <= 17
    again = mixed.select("document.doc_id", "document.source", "size", "target", "taken").collect()
    assert sorted(got, key=repr) == sorted(again, key=repr)


def test_reworded_benchmark_items(spark):
    item = "Yesterday Maria bought 12 apples for 3 dollars each and then Maria gave 5 of them to her friend Tom who ate every one"
    reworded = item.replace("Maria", "Lena").replace("12", "40").replace("Tom", "Piotr")
    mixed_up = reworded.replace("then Lena", "then Oskar")
    documents = [(1, f"some words before {item} and after"), (2, f"Intro text. {reworded}"), (3, mixed_up), (4, "nothing of the kind " * 30), (5, None), (6, "")]
    got = find_leaked_items(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in got} == {(1, 7, False), (2, 7, True)}


def test_benchmark_items_with_words_put_in(spark):
    words = "Yesterday Maria bought 12 ripe apples for 3 dollars each and then Maria gave 5 of them to her old friend Tom who ate every one of them before Anna came home".split()
    thirds = [*words[:11], "Indeed", *words[11:22], "quickly", *words[22:]]
    reworded = [{"Maria": "Lena", "12": "40", "Tom": "Piotr"}.get(w, w) for w in thirds]
    documents = [(1, " ".join(["before", *thirds, "after"])), (2, " ".join(reworded)), (3, " ".join(words[:11] + ["and", "nothing", "else"] * 9))]
    got = find_leaked_items(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.reworded) for r in got} == {(1, False), (2, True)}


def test_benchmark_items_in_other_case(spark):
    item = "Yesterday Maria bought 12 Ripe Apples for 3 dollars each and Then Maria gave 5 of them to her friend Tom who ate every one"
    documents = [(1, f"BEFORE {item.upper()} AFTER"), (2, f"before {item.lower()} after"), (3, "NOTHING OF THE KIND " * 30)]
    got = find_leaked_items(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.share, r.reworded) for r in got} == {(1, 1.0, False), (2, 1.0, False)}


def test_archive_round_trip(spark, workdir):
    big = "<p>ü</p>" * 300
    pages = [(1, "http://a.test/x y", big), (5, "http://b.test/", big), (3, None, big), (2, "http://c.test", "small"), (4, "http://d.test", "small"), (6, "http://e.test", None), (None, "http://f.test", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_warc(frame, f"{workdir}/one", file_bytes=600, shard_bytes=1000)
    write_warc(frame.repartition(4), f"{workdir}/two", file_bytes=600, shard_bytes=1000)
    rows = {r.page_id: r for r in read_warc(spark, f"{workdir}/one").collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 5, 3: 5, 5: None, 2: None, 4: None, 6: None, None: None}
    assert rows[5].payload.decode() == big and rows[1].payload is None and rows[1].payload_bytes == len(big.encode())
    files = [f for f in sorted(os.listdir(f"{workdir}/one")) if f.endswith(".gz")]
    assert len(files) > 1
    for name in files:
        with open(f"{workdir}/one/{name}", "rb") as a, open(f"{workdir}/two/{name}", "rb") as b:
            assert a.read() == b.read()


def test_archive_shards_store_about_the_same_bytes(spark, workdir):
    letters = random.Random(4)
    copies = [(i, None, "same" * 500, 1) for i in range(300)]
    pages = copies + [(i, None, "".join(letters.choices("abcdefghijklmnop", k=6000)), 1) for i in range(300, 400)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, bytes int")
    manifest = write_warc(frame, f"{workdir}/even", shard_bytes=100_000)
    sizes = [r.bytes for r in manifest.collect()]
    assert len(sizes) == 7 and max(sizes) < 1.6 * min(sizes)
    assert read_warc(spark, f"{workdir}/even").count() == len(pages)
    none = frame.where("false")
    write_warc(none, f"{workdir}/none", shard_bytes=10)
    assert read_warc(spark, f"{workdir}/none").count() == 0


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("p/LICENSE", "Released under the MIT License."), ("p/a/b/x.py", "code"), ("p/c/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("p/c/d/y.py", None), ("p/c/z.py", "# Released under the MIT License.\ncode"), ("q/w.py", "a license to speak of"), (None, "")]
    got = {r.path: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).select("file.path", "license", "inherited_from").collect()}
    assert got == {"p/LICENSE": ("MIT", None), "p/a/b/x.py": ("MIT", "p"), "p/c/COPYING": ("Apache-2.0", None), "p/c/d/y.py": ("Apache-2.0", "p/c"), "p/c/z.py": ("MIT", None), "q/w.py": (None, None), None: (None, None)}


def test_full_licences_headers_and_identifiers(spark):
    texts = dict(standard_templates())  # the last of each name is the full text
    holder = "Copyright (c) 2021 Some Body\n\n"  # made up for the test
    full = ["MIT", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "BSD-3-Clause", "MPL-2.0", "Apache-2.0"]
    files = [(f"{name}/full/LICENSE", holder + texts[name], name) for name in full]
    files += [(f"{name}/{i}/x", start + holder + text + end + "\nint main() { return 0; }\n" * 50, name) for name, text in HEADERS.items() for i, (start, end) in enumerate([("/* ", " */\n")])]
    files += [(f"{name}/hash/x.py", "# " + (holder + text).replace("\n", "\n# ") + "\n\nimport os\n" * 50, name) for name, text in HEADERS.items()]
    files += [("s/a.c", "// SPDX-License-Identifier: Apache-2.0\ncode", "Apache-2.0"), ("s/b.c", "/* SPDX-License-Identifier: MIT OR GPL-2.0-only */", "MIT OR GPL-2.0-only")]
    got = scan_licenses(spark.createDataFrame(files, "path string, text string, expected string")).select("file.path", "file.expected", "license", "inherited_from").collect()
    assert [r for r in got if r.license != r.expected or r.inherited_from is not None] == []


def test_token_totals_follow_changes(spark, workdir):
    tokenizers = {"bytes": f"{workdir}/bytes.tiktoken"}
    with open(tokenizers["bytes"], "w") as file:  # a vocabulary of single bytes
        import base64

        file.writelines(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256))
    schema = "source string, lang string, text string, sign int"
    long = "x\n" * 3300  # a run without a space
    assert count_tokens(spark.createDataFrame([(long,)], "text string"), tokenizers).first().tokens == len(long)
    first = spark.createDataFrame([("a", "en", "four", 1), ("a", "en", "sixsix", 1), (None, None, None, 1)], schema)
    change = spark.createDataFrame([("a", "en", "four", -1), ("a", "en", "fourteen", 1), (None, None, None, -1)], schema)
    assert commit_batch(first, 1, f"{workdir}/t", tokenizers)
    assert commit_batch(change, 2, f"{workdir}/t", tokenizers)
    assert not commit_batch(change, 2, f"{workdir}/t", tokenizers)
    assert [tuple(r) for r in token_totals(spark, f"{workdir}/t").collect()] == [("a", "en", "bytes", 2, 14)]


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert mix_sources(documents).count() == 0
    assert find_leaked_items(documents, documents.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
