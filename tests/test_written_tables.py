"""Jobs that write tables: what they leave behind, and what a rerun does."""

import datetime as dt

from hoopline.functions.layout import LEDGER_SCHEMA
from hoopline.plans import jobs, runs
from hoopline.sources import ingest, landing
from hoopline.sources.storage import committed_versions, read_latest
from helpers import raw_rows

AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _tables(workdir, **tables):
    for name, rows in tables.items():
        rows.write.parquet(f"{workdir}/data/{name}.parquet")
    return f"{workdir}/data"


def test_ingest_loads_each_file_once(spark, workdir, data_root):
    data = f"{data_root}/sf0.001"
    root = f"{workdir}/store"
    added = jobs.ingest_new_files(spark, data, root=root)
    assert added.count() > 0
    assert jobs.ingest_new_files(spark, data, root=root).count() == 0
    raw, ledger = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("player_stats_raw", "load_log"))
    store = ingest.LoadStore(root, raw, ledger)
    assert store.raw(spark).count() == raw.count() + added.count()
    report = ingest.new_file_report(spark.read.parquet(f"{data}/landed_files.parquet"), ledger).select("valid").collect()
    assert store.ledger(spark).count() == ledger.count() + sum(r.valid for r in report)
    # The second run reports the same invalid files again.
    rejected = spark.read.option("recursiveFileLookup", "true").parquet(f"{store.live(spark)}/rejected")
    assert rejected.count() == 2 * sum(not r.valid for r in report)


def test_full_refresh_without_files_leaves_empty_typed_tables(spark, workdir, data_root):
    files = spark.read.parquet(f"{data_root}/sf0.001/landed_files.parquet")
    data = _tables(workdir, landed_files=files.limit(0))
    rows = jobs.full_refresh_ingest(spark, data, root=f"{workdir}/store")
    assert rows.count() == 0 and len(rows.columns) == 33
    assert ingest.LoadStore(f"{workdir}/store").ledger(spark).columns == LEDGER_SCHEMA.fieldNames()


def test_merge_keeps_rejected_rows_in_quarantine(spark, workdir):
    # Made-up players; the two named Ann share a key and differ.
    names = [("Ann", 5), ("Ann", 6), ("Bo", 7)]
    raw = raw_rows(spark, [{"player": n, "pts": p, "team_initials": "NYK", "year": 2024} for n, p in names])
    data = _tables(workdir, player_stats_raw=raw, players_current=jobs.staging.staged_players(raw, AT).limit(0))
    tables = runs.TransformTables(f"{workdir}/t")
    for job in (jobs.players_incremental_merge, jobs.players_full_refresh):
        assert [(r.player_name, r.points) for r in job(spark, data, root=tables.root).collect()] == [("Bo", 7)]
        assert sorted(r.points for r in read_latest(spark, tables.quarantine).collect()) == [5, 6]
    assert len(committed_versions(spark, tables.current)) == 2


def test_base_staged_and_points_tables_are_replaced(spark, workdir, data_root):
    data = f"{data_root}/sf0.001"
    for job in (jobs.base_players, jobs.staged_players, jobs.player_points):
        root = f"{workdir}/{job.__name__}"
        rows = job(spark, data, root=root).count()
        assert job(spark, data, root=root).count() == rows > 0
        assert len(committed_versions(spark, root)) == 2
    raw = spark.read.parquet(f"{data}/player_stats_raw.parquet")
    assert jobs.base_players(spark, _tables(workdir, player_stats_raw=raw.limit(0))).count() == 0
    assert jobs.team_players(spark, data).count() == spark.table("team_players").count() > 0


def test_extraction_lands_its_rows(spark, workdir, data_root):
    data = f"{data_root}/sf0.001"
    rows = jobs.extract_team_pages(spark, data, root=workdir)
    files = landing.list_landing_files(spark, f"{workdir}/landing")
    first = {r.blob_name: r.content for r in files.collect()}
    assert len(first) == rows.select("team_initials", "year").distinct().count()
    assert ingest.full_refresh_rows(files).exceptAll(rows).count() == 0
    assert {r.outcome for r in read_latest(spark, f"{workdir}/fetch_errors").collect()} <= {"retry", "skip"}
    jobs.extract_team_pages(spark, data, root=workdir)
    assert {r.blob_name: r.content for r in landing.list_landing_files(spark, f"{workdir}/landing").collect()} == first


def test_pages_are_parsed_before_the_join_above_the_broadcast_bound(spark, data_root, monkeypatch):
    fetches = spark.read.parquet(f"{data_root}/sf0.001/team_pages.parquet")
    expected = jobs.pages.extract_team_pages(fetches, AT)
    monkeypatch.setattr(jobs.pages, "LATEST_BROADCAST_MAX_ROWS", 0)
    rows = jobs.pages.extract_team_pages(fetches, AT)
    assert rows.exceptAll(expected).count() == 0 and expected.exceptAll(rows).count() == 0
