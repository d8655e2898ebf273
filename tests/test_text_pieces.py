"""Python steps pass on their results piece by piece, however many rows arrive."""

import pyarrow as pa

from hoopline.functions.text_pieces import text_pieces
from hoopline.sources import landing, pages
from hoopline.sources.landing import csv_records, split_csv


def test_pieces_hold_every_text_in_order_and_a_bounded_size():
    texts = ["é" * 3, None, "", "x" * 50, "y" * 4, "z" * 6, "w"]
    pieces = list(text_pieces(iter([pa.array(texts), pa.array([], pa.string()), pa.array(["v"])]), size=10))
    assert pieces == [["é" * 3, None, ""], ["x" * 50], ["y" * 4, "z" * 6], ["w"], ["v"]]


def test_records_of_many_files_never_stand_in_memory_together():
    text = "a,b\n" + "1,2\n" * 2_000
    results = [len(r) for r in landing._csv_records(iter([pa.array([text] * 1_000)]))]
    assert sum(results) == 1_000 and max(results) * len(text) <= 1 << 20


def test_tables_of_many_pages_never_stand_in_memory_together():
    html = f"<table><tr><td>1</td></tr></table><p>{'x' * 100_000}</p>"
    results = [len(r) for r in pages._stats_tables(iter([pa.array([html] * 100)]))]
    assert sum(results) == 100 and max(results) * len(html) <= 1 << 20


def test_each_file_gets_its_own_records_across_pieces(spark):
    # One partition, so that a single batch of rows is passed on in several pieces.
    texts = {i: None if i % 7 == 0 else f"n,{i}\n" + f'"{i}, x",y\n' * (i * 20) for i in range(200)}
    files = spark.createDataFrame(list(texts.items()), "id long, content string").coalesce(1)
    found = {r.id: r.records for r in files.select("id", csv_records("content").alias("records")).collect()}
    assert found == {i: split_csv(t) for i, t in texts.items()}
