"""Tables stored as folders, and results that must not depend on batches.
All rows are made up for the tests or copied from the given tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hoopline.functions.layout import FILE_HEADER
from hoopline.operators import merge
from hoopline.plans import jobs
from hoopline.sources.landing import validate_files
from hoopline.sources.pages import typed_cell
from hoopline.sources.storage import worker_file_system
from hoopline.streaming.ingest_stream import first_valid


def test_streams_read_a_table_stored_as_a_folder(spark, data_root, workdir):
    source = f"{data_root}/sf0.001"
    for name in ("landed_files", "load_log", "player_stats_raw"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    for job in (jobs.stream_ingest_files, jobs.stream_scoring_leaders):
        expected, got = job(spark, source), job(spark, workdir)
        assert got.count() == expected.count() > 0


def test_the_first_valid_version_of_a_file_is_loaded(spark):
    header = ",".join(FILE_HEADER)
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [("a", day(1), 5, "broken"), ("a", day(2), 6, header), ("a", day(3), 7, header + "\n"), ("b", day(1), 8, "broken"), ("b", day(2), 9, "broken too")]
    files = spark.createDataFrame(rows, "blob_name string, landed_at timestamp, size_bytes long, content string")
    got = {r.blob_name: (r.size_bytes, r.valid) for r in first_valid(validate_files(files)).collect()}
    assert got == {"a": (6, True), "b": (8, False)}


def test_an_older_row_does_not_change_the_write_time(spark):
    rows = [("k", dt.datetime(2026, 1, 2), 10, dt.datetime(2026, 2, 1)), ("k", dt.datetime(2026, 1, 1), 7, dt.datetime(2026, 3, 1))]
    source = spark.createDataFrame(rows, "player_id string, _load_timestamp timestamp, points long, _transform_timestamp timestamp")
    row = merge.accepted_rows(merge.version_summary(source), source.columns).first()
    assert (row.points, row._transform_timestamp) == (10, dt.datetime(2026, 2, 1))


def test_cells_that_only_a_cast_takes_for_numbers_are_null(spark):
    cells = spark.createDataFrame([("12d",), ("3F",), ("NaN",), ("1,234",), (".375",)], "cell string")
    got = [r[0] for r in cells.select(typed_cell(F.col("cell"), "double")).collect()]
    assert got == [None, None, None, 1234.0, 0.375]


def test_workers_write_to_full_addresses_only(workdir):
    store, path = worker_file_system(f"file:{workdir}")
    assert path == workdir and store.type_name == "local"
    for address in (workdir, "ftp://host/x"):
        with pytest.raises(ValueError):
            worker_file_system(address)
