"""Written layouts, and where Python runs in the plans."""

import contextlib
import datetime as dt
import glob
import io
import os

import pyarrow.parquet as pq
import pytest

from hoopline.operators import staging
from hoopline.plans import jobs
from hoopline.sources.storage import latest_version_path, read_latest, write_version

AT = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _files(path: str) -> list[str]:
    return sorted(glob.glob(os.path.join(_local(path), "**", "*.parquet"), recursive=True))


def test_base_is_partitioned_by_transform_day_and_sorted_by_team(spark, data_root, workdir):
    raw = spark.read.parquet(f"{data_root}/sf0.01/player_stats_raw.parquet")
    root = f"{workdir}/base"
    staging.write_base(staging.base_players(raw, AT), root)
    path = latest_version_path(spark, root)
    parts = os.listdir(_local(path))
    assert "_transform_date=2026-10-01" in parts
    for f in _files(path):
        teams = pq.read_table(f, columns=["team_initials"]).column(0).to_pylist()
        assert teams == sorted(teams)
    back = staging.read_base(spark, root)
    assert back.columns == raw.columns + ["_transform_timestamp"]
    assert back.count() == raw.count()


def test_staged_files_are_sorted_by_team_and_season(spark, data_root, workdir):
    staged = jobs.staged_players(spark, f"{data_root}/sf0.01")
    path = staging.write_staged(staged, f"{workdir}/staged")
    ranges = []
    for f in _files(path):
        t = pq.read_table(f, columns=["team_initials", "season_year"]).to_pylist()
        keys = [(r["team_initials"], r["season_year"]) for r in t]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    # Range partitioning: files cover disjoint key ranges.
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_versions_replace_without_deleting(spark, workdir):
    root = f"{workdir}/table"
    first = write_version(spark.range(3), root)
    second = write_version(spark.range(5), root)
    assert read_latest(spark, root).count() == 5
    assert os.path.isdir(_local(first)) and os.path.isdir(_local(second))


@pytest.mark.parametrize(
    "name",
    ["scoring_leaders", "players_incremental_merge", "player_points", "data_quality_suite", "duplicate_loads", "grid_coverage"],
)
def test_no_python_in_sql_only_jobs(spark, data_root, name):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        getattr(jobs, name)(spark, f"{data_root}/sf0.001").explain("formatted")
    plan = buf.getvalue()
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_leaders_without_broadcast_use_a_shuffle_join_and_agree(spark, data_root):
    from hoopline.operators import ranking

    staged = jobs.staged_players(spark, f"{data_root}/sf0.01").select(
        "player_id", "player_name", "season_year", "team_initials", "points"
    )
    keys = ["team_initials", "season_year"]
    broadcast = ranking.top_with_ties(staged, keys, "points")
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    settings = {k: spark.conf.get(k, None) for k in names}
    try:
        for k in settings:
            spark.conf.set(k, "-1")
        shuffled = ranking.top_with_ties(staged, keys, "points", broadcast_max_rows=0)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            shuffled.explain("formatted")
        assert "SortMergeJoin" in buf.getvalue() and "BroadcastHashJoin" not in buf.getvalue()
        assert shuffled.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(shuffled).count() == 0
    finally:
        for k, v in settings.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
