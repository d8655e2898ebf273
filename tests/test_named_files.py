"""Writing text files under names of the data's own."""

import os

import pytest

from hoopline.sources.landing import list_landing_files, split_csv
from hoopline.streaming.ingest_stream import landing_stream_from_files


def files_under(root):
    return {os.path.relpath(os.path.join(d, f), root): open(os.path.join(d, f)).read() for d, _, fs in os.walk(root) for f in fs if not f.endswith(".crc")}


def test_batch_and_stream_name_nested_files_alike(spark, workdir):
    for path in ("a/NYK/2024.csv", "b/NYK/2024.csv", "c d/x%20y.csv"):
        os.makedirs(os.path.dirname(f"{workdir}/in/{path}"), exist_ok=True)
        with open(f"{workdir}/in/{path}", "w") as f:
            f.write(path)
    stream = landing_stream_from_files(spark, f"{workdir}/in")
    stream.writeStream.format("parquet").option("checkpointLocation", f"{workdir}/c").trigger(availableNow=True).start(f"{workdir}/out").awaitTermination()
    streamed = {(r.blob_name, r.content) for r in spark.read.parquet(f"{workdir}/out").collect()}
    assert streamed == {(r.blob_name, r.content) for r in list_landing_files(spark, f"{workdir}/in").collect()}
    assert streamed == {(f"landing/{p}", p) for p in ("a/NYK/2024.csv", "b/NYK/2024.csv", "c d/x%20y.csv")}


def test_a_carriage_return_alone_ends_no_record():
    assert split_csv('a\rb,"c\r\nd\r"\r\ne,f\r') == [["a\rb", "c\r\nd\r"], ["e", "f\r"]]
