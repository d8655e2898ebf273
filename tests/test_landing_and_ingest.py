"""Landing files: tokenizing, validation, typed parse, writing, and loading
each file exactly once."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from hoopline.functions.layout import FILE_HEADER, RAW_COLUMNS
from hoopline.plans import jobs
from hoopline.sources import ingest, landing, pages
from hoopline.sources.landing import split_csv

HEADER = ",".join(FILE_HEADER)
# A made-up record in landing-file layout (33 fields).
GOOD = '1.0,"Ann ""A"" O\'Day, Jr",28.0,PG,10,,300,50,100,0.5,5,20,.25,45,80,0.5625,0.525,10,12,0.833,3,30,33,40,5,2,9,12,115,"MVP-3,AS",2024,NYK,2025-10-01 23:30:00.123456'
TOTALS = ',Team Totals,,,10,10,300,50,100,0.5,5,20,0.25,45,80,0.5625,0.525,10,12,0.833,3,30,33,40,5,2,9,12,115,,2024,NYK,2025-10-01 23:30:00'


def _files(spark, contents: dict):
    rows = [(name, dt.datetime(2025, 10, 2, tzinfo=dt.timezone.utc), len(text.encode()), text) for name, text in contents.items()]
    return spark.createDataFrame(rows, "blob_name string, landed_at timestamp, size_bytes long, content string")


def test_split_csv_quotes_crlf_and_empty_lines():
    text = 'a,"b ""x"", c",\r\n\r\n1,2\n'
    assert split_csv(text) == [["a", 'b "x", c', ""], ["1", "2"]]


def test_validation_cases(spark):
    files = _files(
        spark,
        {
            "landing/NYK/2024.csv": f"{HEADER}\r\n{GOOD}\r\n{TOTALS}\r\n",
            "landing/NYK/2023.csv": f"{HEADER}\n",  # header only
            "landing/NYK/2022.csv": HEADER.replace(",Awards", ",Trp-Dbl,Awards") + "\n",
            "landing/NYK/2021.csv": f"{HEADER}\n{GOOD}\n{GOOD[:40]}",  # cut short
            "landing/NYK/2020.csv": f"{HEADER}\n{GOOD.replace(',10,,300', ',ten,,300')}\n",
            "landing/NYK/2019.csv": f"{HEADER}\n{GOOD.replace('23:30:00.123456', '23:30')}\n",
            "landing/NYK/2018.csv": "",
        },
    )
    got = {r.blob_name: (r.header_ok, r.data_rows, r.bad_rows, r.valid) for r in landing.landing_file_validation(files).collect()}
    assert got == {
        "landing/NYK/2024.csv": (True, 2, 0, True),
        "landing/NYK/2023.csv": (True, 0, 0, True),
        "landing/NYK/2022.csv": (False, 0, None, False),
        "landing/NYK/2021.csv": (True, 2, 1, False),
        "landing/NYK/2020.csv": (True, 1, 1, False),
        "landing/NYK/2019.csv": (True, 1, 1, False),
        "landing/NYK/2018.csv": (False, 0, None, False),
    }


def test_typed_parse_keeps_text_exactly(spark):
    files = _files(spark, {"landing/NYK/2024.csv": f"{HEADER}\n{GOOD}\n{TOTALS}\n"})
    rows = {r.player: r for r in landing.landed_rows(files).collect()}
    ann = rows['Ann "A" O\'Day, Jr']
    assert ann.rk == 1.0 and ann.gs is None and ann.fg3_pct == 0.25 and ann.awards == "MVP-3,AS"
    micros = landing.landed_rows(files).select(F.unix_micros("_load_timestamp")).collect()
    expected = int(dt.datetime(2025, 10, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert {m[0] for m in micros} == {expected + 123456, expected}
    assert rows["Team Totals"].rk is None


def test_landing_round_trip_is_exact(spark, workdir):
    raw = spark.read.parquet(_sample_raw_path(spark, workdir))
    root = f"{workdir}/landing"
    ordered = raw.withColumn("_row_no", F.monotonically_increasing_id())
    written = landing.write_landing_files(ordered, root, "_row_no").collect()
    assert len(written) == raw.select("team_initials", "year").distinct().count()
    listing = landing.list_landing_files(spark, root)
    assert {r.blob_name for r in listing.collect()} == {r.blob_name for r in written}
    sizes = {r.blob_name: r.size_bytes for r in listing.collect()}
    assert all(sizes[r.blob_name] == r.size_bytes for r in written)
    back = landing.landed_rows(listing)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    # A rerun with the same rows rewrites identical files.
    first = {r.blob_name: r.content for r in listing.collect()}
    landing.write_landing_files(ordered, root, "_row_no").collect()
    second = {r.blob_name: r.content for r in landing.list_landing_files(spark, root).collect()}
    assert first == second


def _sample_raw_path(spark, workdir):
    """A few made-up loads with awkward names, written once as Parquet."""
    from helpers import raw_rows

    ts = dt.datetime(2025, 10, 1, 23, 30, 0, 654321, tzinfo=dt.timezone.utc)
    rows = [
        {"rk": 1.0, "player": ' Zoë "Z" Smith, Jr ', "age": 23.0, "pts": 1200, "fg_pct": 0.375, "year": 2024, "team_initials": "NYK", "_load_timestamp": ts},
        {"rk": 2.0, "player": "Bo ", "pts": None, "year": 2024, "team_initials": "NYK", "_load_timestamp": ts},
        {"player": "Team Totals", "pts": 1200, "year": 2024, "team_initials": "NYK", "_load_timestamp": ts, "awards": "MVP-3,AS"},
        {"rk": 1.0, "player": "Cy", "pts": 5, "year": 2025, "team_initials": "ATL", "_load_timestamp": ts},
    ]
    path = f"{workdir}/raw_sample"
    raw_rows(spark, rows).write.parquet(path)
    return path


def _store(spark, workdir, data_dir):
    from hoopline.sources.storage import read_table

    return ingest.LoadStore(
        f"{workdir}/store",
        prior_raw=read_table(spark, data_dir, "player_stats_raw"),
        prior_ledger=read_table(spark, data_dir, "load_log"),
    )


def test_ingest_loads_each_file_once(spark, workdir, data_root):
    data_dir = f"{data_root}/sf0.01"
    files = spark.read.parquet(f"{data_dir}/landed_files.parquet")
    store = _store(spark, workdir, data_dir)
    before = store.raw(spark).count()
    expected = jobs.ingest_new_files(spark, data_dir)
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    first = ingest.run_ingest(spark, files, store, at)
    assert first.rows_loaded == expected.count()
    assert first.files_loaded == jobs.load_counts(spark, data_dir).count()
    again = ingest.run_ingest(spark, files, store, at + dt.timedelta(hours=1))
    assert again.files_loaded == 0 and again.rows_loaded == 0
    assert store.raw(spark).count() == before + expected.count()


def test_a_stop_between_data_and_ledger_does_not_duplicate(spark, workdir, data_root):
    data_dir = f"{data_root}/sf0.01"
    files = spark.read.parquet(f"{data_dir}/landed_files.parquet")
    store = _store(spark, workdir, data_dir)
    before = store.raw(spark).count()
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    ingest.run_ingest(spark, files, store, at, stop_before_ledger=True)
    assert store.raw(spark).count() == before
    done = ingest.run_ingest(spark, files, store, at + dt.timedelta(minutes=5))
    assert store.raw(spark).count() == before + done.rows_loaded
    assert done.rows_loaded == jobs.ingest_new_files(spark, data_dir).count()


def test_full_refresh_replaces_raw_and_ledger(spark, workdir, data_root):
    data_dir = f"{data_root}/sf0.01"
    files = spark.read.parquet(f"{data_dir}/landed_files.parquet")
    store = _store(spark, workdir, data_dir)
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    outcome = ingest.run_full_refresh(spark, files, store, at)
    raw = store.raw(spark)
    assert raw.count() == outcome.rows_loaded == jobs.full_refresh_ingest(spark, data_dir).count()
    ledger = store.ledger(spark)
    assert ledger.count() == outcome.files_loaded
    assert ledger.select("blob_name").distinct().count() == ledger.count()
    # Nothing valid: the tables read as empty but typed.
    nothing = files.where("false")
    ingest.run_full_refresh(spark, nothing, store, at + dt.timedelta(days=1))
    assert store.raw(spark).count() == 0 and store.raw(spark).columns == RAW_COLUMNS
    assert store.ledger(spark).count() == 0


def test_two_step_landing_demo(spark, workdir):
    """Land three teams, rerun, land six (rewriting three), change a file,
    full refresh: files loaded 18, 0, 18, 0, 36."""
    from helpers import raw_rows

    teams = ["MIL", "ATL", "NYK", "LAL", "BOS", "MIA"]
    ts = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)

    def rows_for(team_list, pts):
        return raw_rows(spark, [
            {"player": f"P{t}{y}", "pts": pts, "year": y, "team_initials": t, "_load_timestamp": ts}
            for t in team_list for y in range(2020, 2026)
        ]).withColumn("_row_no", F.lit(0))

    root = f"{workdir}/landing"
    store = ingest.LoadStore(f"{workdir}/store")
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    loaded = []
    landing.write_landing_files(rows_for(teams[:3], 1), root, "_row_no").collect()
    loaded.append(ingest.run_ingest(spark, landing.list_landing_files(spark, root), store, at).files_loaded)
    loaded.append(ingest.run_ingest(spark, landing.list_landing_files(spark, root), store, at + dt.timedelta(1)).files_loaded)
    landing.write_landing_files(rows_for(teams, 2), root, "_row_no").collect()
    loaded.append(ingest.run_ingest(spark, landing.list_landing_files(spark, root), store, at + dt.timedelta(2)).files_loaded)
    landing.write_landing_files(rows_for(["NYK"], 3), root, "_row_no").collect()
    loaded.append(ingest.run_ingest(spark, landing.list_landing_files(spark, root), store, at + dt.timedelta(3)).files_loaded)
    assert store.ledger(spark).count() == 36
    loaded.append(ingest.run_full_refresh(spark, landing.list_landing_files(spark, root), store, at + dt.timedelta(4)).files_loaded)
    assert loaded == [18, 0, 18, 0, 36]
    assert store.ledger(spark).count() == 36


def test_page_rows_land_and_load_back(spark, workdir, data_root):
    """Pages extracted, landed as CSV, listed and parsed back give the same rows."""
    data_dir = f"{data_root}/sf0.01"
    team_pages = spark.read.parquet(f"{data_dir}/team_pages.parquet")
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rows = pages.page_rows(team_pages, at)
    root = f"{workdir}/landing"
    landing.write_landing_files(rows, root, "_row_no").collect()
    back = landing.landed_rows(landing.list_landing_files(spark, root))
    extracted = pages.extract_team_pages(team_pages, at)
    assert back.exceptAll(extracted).count() == 0 and extracted.exceptAll(back).count() == 0
    assert pd.Series([r.size_bytes for r in landing.list_landing_files(spark, root).collect()]).min() > 0


def test_spark_csv_scan_reads_landed_files(spark, workdir):
    raw = spark.read.parquet(_sample_raw_path(spark, workdir))
    root = f"{workdir}/landing"
    landing.write_landing_files(raw.withColumn("_row_no", F.lit(0)), root, "_row_no").collect()
    scanned = landing.read_landing_csv(spark, f"{root}/*/*.csv")
    assert scanned.columns == RAW_COLUMNS
    assert scanned.exceptAll(raw).count() == 0 and raw.exceptAll(scanned).count() == 0


def test_landing_write_report_counts_rows_and_bytes(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    report = jobs.landing_write_report(spark, data_dir).toPandas()
    extracted = jobs.extract_team_pages(spark, data_dir).groupBy("team_initials", "year").count().toPandas()
    got = {(r.team_initials, r.year): r.rows for r in report.itertuples()}
    assert got == {(r.team_initials, r.year): r["count"] for _, r in extracted.iterrows()}
    assert all(name == f"landing/{t}/{y}.csv" for name, t, y in zip(report.blob_name, report.team_initials, report.year))
    assert (report.size_bytes > 0).all()
