"""Whole runs: models built in order, tests between them, errors block."""

import datetime as dt

from pyspark.sql import functions as F

from hoopline.plans import runs
from hoopline.sources.storage import read_latest
from helpers import raw_rows

AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _roster(spark, namesakes: bool):
    # Made-up roster large enough to train the model; optionally two
    # namesakes on one team-season, which share a key.
    rows = []
    for i in range(60):
        rows.append({"player": f"P{i}", "team_initials": "NYK" if i % 2 else "ATL", "year": 2020 + i % 3,
                     "age": 20.0 + i % 7, "g": 10 + i, "mp": 100 + 7 * i, "fga": 30 + i, "fg_pct": 0.4 + (i % 5) / 50,
                     "fg3a": i % 9, "fg3_pct": (i % 4) / 10, "pts": 50 + 3 * i + (i % 4)})
    if namesakes:
        rows.append(dict(rows[0], pts=1))
    return raw_rows(spark, rows)


def test_transform_run_builds_everything_when_tests_pass(spark, workdir):
    log = runs.transform_run(spark, _roster(spark, False), runs.TransformTables(workdir), None, AT, run_ml=True)
    status = {(r[2], r[3], r[4], r[5]): r[7] for r in log.rows}
    assert status[("model", "players_incremental_merge", None, None)] == "success"
    assert status[("model", "over_performers", None, None)] == "success"
    # The incremental table's test of unique teams fails, but nothing depends on it.
    assert status[("check", "players_incremental_merge", "unique", "team_initials")] == "error"
    assert status[("check", "staged_players", "only_value", "team_initials")] == "warn"
    assert read_latest(spark, f"{workdir}/player_points").count() == 60
    assert spark.table("scoring_leaders").count() > 0


def test_transform_run_skips_dependents_of_a_failed_test(spark, workdir):
    log = runs.transform_run(spark, _roster(spark, True), runs.TransformTables(workdir), None, AT, run_ml=True)
    status = {(r[2], r[3]): r[7] for r in log.rows if r[2] == "model"}
    assert status[("model", "staged_players")] == "success"
    for model in ["players_incremental_merge", "team_players", "scoring_leaders", "player_points", "team_points", "over_performers"]:
        assert status[("model", model)] == "skipped"
    counts = {r[3]: r[8] for r in log.rows if r[2] == "model"}
    assert counts["base_players"] == 61 and counts["staged_players"] == 61


def test_reports_outlive_the_run_and_tests_can_only_report(spark, workdir):
    tables = runs.TransformTables(workdir)
    log = runs.transform_run(spark, _roster(spark, True), tables, None, AT, run_ml=True, team="ATL", block_dependents=False)
    status = {(r[2], r[3], r[4], r[5]): r[7] for r in log.rows}
    assert status[("check", "staged_players", "unique", "player_id")] == "error"
    assert status[("check", "team_players", "only_value", "team_initials")] == "pass"
    for report in ("team_players", "scoring_leaders", "team_points", "over_performers"):
        assert status[("model", report, None, None)] == "success"
        assert read_latest(spark, f"{workdir}/{report}").count() > 0


def test_elt_run_and_audit(spark, workdir, data_root):
    data_dir = f"{data_root}/sf0.001"
    def read(name):
        return spark.read.parquet(f"{data_dir}/{name}.parquet")

    log = runs.elt_run(spark, read("team_pages"), read("landed_files"), read("load_log"), read("player_stats_raw"),
                       read("players_current"), runs.EltTables(f"{workdir}/run"), AT, run_ml=True)
    names = [r[3] for r in log.rows if r[2] == "model"]
    assert names[:5] == ["triage_fetch_errors", "extract_team_pages", "ingest_new_files", "base_players", "staged_players"]
    runs.append_audit(log.table(spark), f"{workdir}/audit")
    runs.append_audit(log.table(spark).withColumn("run_id", F.lit("second")), f"{workdir}/audit")
    audit = spark.read.parquet(f"{workdir}/audit")
    assert audit.count() == 2 * len(log.rows)


def test_elt_full_refresh_reloads_every_valid_file(spark, workdir, data_root):
    from hoopline.sources import ingest, landing

    data_dir = f"{data_root}/sf0.001"
    def read(name):
        return spark.read.parquet(f"{data_dir}/{name}.parquet")

    tables = runs.EltTables(f"{workdir}/run")
    log = runs.elt_run(spark, read("team_pages"), read("landed_files"), read("load_log"), read("player_stats_raw"),
                       read("players_current"), tables, AT, full_refresh=True)
    store = ingest.LoadStore(tables.load_store)
    listing = read("landed_files").join(
        landing.list_landing_files(spark, tables.landing).select("blob_name"), "blob_name", "left_anti"
    ).unionByName(landing.list_landing_files(spark, tables.landing).select(*read("landed_files").columns))
    expected = ingest.full_refresh_rows(listing)
    raw = store.raw(spark)
    assert raw.exceptAll(expected).count() == 0 and expected.exceptAll(raw).count() == 0
    loaded = {r[3]: r[8] for r in log.rows if r[2] == "model"}["ingest_new_files"]
    assert loaded == expected.count()


def test_transform_full_refresh_rebuilds_current_table(spark, workdir):
    raw = _roster(spark, False)
    current = runs.transform_run(spark, raw, runs.TransformTables(workdir), None, AT)
    assert current is not None
    later = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    runs.transform_run(spark, raw.limit(10), runs.TransformTables(workdir), None, later, full_refresh=True)
    assert read_latest(spark, f"{workdir}/players_current").count() == 10
