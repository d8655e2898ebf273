"""Data tests, audits, approximate reports and set fingerprints."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hoopline.functions.layout import STAT_COLUMNS
from hoopline.operators import quality
from hoopline.plans import jobs


def test_each_check_passes_and_fails(spark):
    df = spark.createDataFrame([("a", "NYK"), ("a", None), ("b", "ATL"), (None, "NYK")], "player_id string, team_initials string")
    assert [r.player_id for r in quality.check_unique(df, "player_id").collect()] == ["a"]
    assert quality.check_unique(df.where("player_id = 'b'"), "player_id").count() == 0
    assert quality.check_not_null(df, "player_id").count() == 1
    assert quality.check_not_null(df.where("player_id IS NOT NULL"), "player_id").count() == 0
    assert [r.team_initials for r in quality.check_only_value(df, "team_initials").collect()] == ["ATL"]
    checks = [
        quality.Check("m", "unique", "player_id", quality.ERROR),
        quality.Check("m", "not_null", "player_id", quality.ERROR),
        quality.Check("m", "only_value", "team_initials", quality.WARN, "NYK"),
    ]
    status = {r.check_name: (r.failures, r.status) for r in quality.check_suite({"m": df}, checks).collect()}
    assert status == {"unique": (1, "error"), "not_null": (1, "error"), "only_value": (1, "warn")}


def test_errors_block_all_dependents():
    rows = [{"model": "staged_players", "status": "error"}, {"model": "team_players", "status": "warn"}]
    from hoopline.plans.runs import DEPENDENTS

    blocked = quality.blocked_models(rows, DEPENDENTS)
    assert {"players_incremental_merge", "team_players", "team_points", "over_performers"} <= blocked
    assert quality.blocked_models([{"model": "team_players", "status": "warn"}], DEPENDENTS) == set()


def test_approx_distinct_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    approx = jobs.approx_distinct_players_by_season(spark, data_dir).toPandas().set_index("season_year")
    exact = jobs.staged_players(spark, data_dir).groupBy("season_year").agg(
        F.count_distinct("player_name").alias("n"), F.count(F.lit(1)).alias("rows")
    ).toPandas().set_index("season_year")
    joined = approx.join(exact)
    assert (abs(joined.players_estimate - joined.n) <= 0.05 * joined.n).all()
    assert (joined.row_count == joined.rows).all()


def test_percentiles_within_rank_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = jobs.points_percentiles_by_season(spark, data_dir).toPandas().set_index("season_year")
    pts = jobs.staged_players(spark, data_dir).where("points IS NOT NULL").select("season_year", "points").toPandas()
    for season, group in pts.groupby("season_year"):
        values = sorted(group.points)
        n = len(values)
        assert got.loc[season, "n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = values[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= got.loc[season, col] <= hi


def _distinct_sets(pdf, keys):
    out = {}
    for key, g in pdf.groupby(keys, dropna=False):
        out[key] = {tuple(None if pd.isna(v) else v for v in row) for row in g[STAT_COLUMNS].itertuples(index=False)}
    return out


def test_page_raw_consistency_against_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = jobs.page_raw_consistency(spark, data_dir).toPandas()
    page = jobs.extract_team_pages(spark, data_dir).toPandas()
    raw = spark.read.parquet(f"{data_dir}/player_stats_raw.parquet").toPandas()
    page_sets = _distinct_sets(page, ["team_initials", "year"])
    load_sets = _distinct_sets(raw, ["team_initials", "year", "_load_timestamp"])
    for r in got.itertuples():
        expected = any(k[:2] == (r.team_initials, r.year) and s == page_sets[(r.team_initials, r.year)] for k, s in load_sets.items())
        assert r.same == expected
        assert r.page_rows == len(page[(page.team_initials == r.team_initials) & (page.year == r.year)])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_relanded_changed_files_against_brute_force(spark, data_root, scale):
    from hoopline.sources import landing

    data_dir = f"{data_root}/{scale}"
    got = jobs.relanded_changed_files(spark, data_dir).toPandas().set_index("blob_name")
    listed = spark.read.parquet(f"{data_dir}/landed_files.parquet")
    ledger = spark.read.parquet(f"{data_dir}/load_log.parquet")
    checked = landing.validate_files(listed.join(ledger.select("blob_name"), "blob_name", "left_semi")).where("valid")
    rows = landing.file_rows(checked, keep=["blob_name"]).toPandas()
    raw = spark.read.parquet(f"{data_dir}/player_stats_raw.parquet").toPandas()
    load_sets = _distinct_sets(raw, ["team_initials", "year", "_load_timestamp"])
    assert set(got.index) == {r.blob_name for r in checked.select("blob_name").collect()}
    for name, g in rows.groupby("blob_name"):
        first = g[g._record_no == 0].iloc[0]
        file_set = {tuple(None if pd.isna(v) else v for v in row) for row in g[STAT_COLUMNS].itertuples(index=False)}
        same = any(k[:2] == (first.team_initials, first.year) and s == file_set for k, s in load_sets.items())
        assert bool(got.loc[name, "changed"]) == (not same)
