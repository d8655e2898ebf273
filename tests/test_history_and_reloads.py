"""Version history, corrected files, chosen team-seasons, and players from a file stream."""

import datetime as dt

from pyspark.sql import functions as F

from hoopline.functions.layout import STAGED_COLUMNS
from hoopline.operators import history, merge, staging
from hoopline.operators.history import CURRENT_TABLE_HISTORY_SQL, current_table_history
from hoopline.plans import jobs
from hoopline.sources.storage import read_table
from helpers import assert_same_rows, duck, raw_rows

DAY = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def test_history_of_made_up_runs(spark):
    # (run, points, day of the load): made-up values of one player-season.
    taken = [(1, 5, 0), (1, 5, 0), (2, 5, 3), (3, 9, 4), (3, 7, 1), (4, 1, 5), (4, 2, 5), (5, 5, 2)]
    inputs = None
    for run, points, day in taken:
        raw = raw_rows(spark, [{"player": "Ann", "pts": points, "team_initials": "NYK", "year": 2024, "_load_timestamp": DAY + dt.timedelta(day)}])
        row = staging.staged_players(raw, DAY).selectExpr(f"{run}L AS run_id", *STAGED_COLUMNS)
        inputs = row if inputs is None else inputs.unionByName(row)
    found = current_table_history(inputs).orderBy("version").collect()
    assert [(r.version, r.run_id, r.replaced_by_run_id, r.points) for r in found] == [(1, 1, 3, 5), (2, 3, 5, 9), (3, 5, None, 5)]


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_history_deals_each_row_once_unless_a_key_has_many(spark, data_root, monkeypatch):
    inputs = read_table(spark, f"{data_root}/sf0.001", "merge_inputs")
    once = current_table_history(inputs)
    assert shuffles(once) == 1
    # Made-up rows: one player-season taken in over and over, with and without a key.
    key = inputs.first().player_id
    hot = inputs.where(F.col("player_id") == key).limit(1).crossJoin(spark.range(300)).withColumn("points", F.col("id") % 7)
    hot = hot.withColumn("run_id", F.col("id") % 200).withColumn("_load_timestamp", F.timestamp_seconds(F.col("id") % 100)).drop("id")
    more = inputs.union(hot).union(hot.withColumn("player_id", F.lit(None).cast("string")))
    monkeypatch.setattr(history, "CROWD", 100)
    split = current_table_history(more)
    assert shuffles(split) == 3
    monkeypatch.setattr(history, "CROWD", 10_000)
    plain = current_table_history(more)
    assert shuffles(plain) == 1
    repeated = more.union(more).union(more)
    thinned = current_table_history(repeated)
    assert shuffles(thinned) == 2
    assert split.where("player_id is null").count() > 1 and split.where(F.col("player_id") == key).count() > 1
    assert_same_rows(split.toPandas(), plain.toPandas())
    assert_same_rows(thinned.toPandas(), plain.toPandas())
    assert current_table_history(inputs.limit(0)).isEmpty()


def test_history_matches_sql(spark, data_root):
    for scale in ("sf0.01", "odd"):
        data = f"{data_root}/{scale}"
        assert_same_rows(jobs.current_table_history(spark, data).toPandas(), duck(data, CURRENT_TABLE_HISTORY_SQL))


def test_reload_replaces_corrected_team_seasons_once(spark, workdir, data_root):
    data = f"{data_root}/odd"
    changed = jobs.relanded_changed_files(spark, data).where("changed")
    cells = changed.select("team_initials", "year")
    raw = read_table(spark, data, "player_stats_raw")
    after = jobs.reload_changed_files(spark, data, root=workdir)
    assert changed.count() > 0
    others = [t.join(cells, ["team_initials", "year"], "left_anti") for t in (raw, after)]
    assert others[0].exceptAll(others[1]).isEmpty() and others[1].exceptAll(others[0]).isEmpty()
    reloaded = after.join(cells, ["team_initials", "year"], "left_semi").count()
    assert reloaded == sum(r.file_rows for r in changed.collect())
    again = jobs.reload_changed_files(spark, data, root=workdir)
    assert after.exceptAll(again).isEmpty() and again.count() == after.count()


def test_loaded_cells_are_known_on_a_rerun(spark, workdir, data_root):
    data = f"{data_root}/sf0.001"
    first = {(r.team_initials, r.year): r for r in jobs.extract_load_run(spark, data, root=workdir).collect()}
    second = {(r.team_initials, r.year): r for r in jobs.extract_load_run(spark, data, root=workdir).collect()}
    assert len(first) == jobs.request_grid(spark, data).count()
    assert {r.load_status for r in first.values()} >= {"loaded", "known", "missing"}
    for cell, row in first.items():
        assert second[cell].load_status == ("known" if row.load_status == "loaded" else row.load_status)
        assert row.load_status == "loaded" or row.rows_loaded == 0
    chosen = jobs.extract_load_run(spark, data, teams=["NYK"], years=[2024, 2025]).collect()
    assert {(r.team_initials, r.year) for r in chosen} == {c for c in first if c[0] == "NYK" and c[1] in (2024, 2025)} != set()


def test_players_from_a_file_stream_equal_a_batch_merge(spark, data_root):
    data = f"{data_root}/sf0.01"
    staged = staging.staged_players(jobs.ingest_new_files(spark, data), DAY)
    start = read_table(spark, data, "players_current")
    expected = merge.merge_upsert(start, staged, high_water_column=None).table.drop("_transform_timestamp")
    found = jobs.stream_files_to_players(spark, data).drop("_transform_timestamp")
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
