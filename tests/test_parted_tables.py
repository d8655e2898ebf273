"""The current player table in parts: few are rewritten, stops do no harm."""

import datetime as dt

from hoopline.operators import merge, staging
from hoopline.plans import runs
from hoopline.sources import parted
from hoopline.sources.storage import committed_versions, list_children
from helpers import raw_rows

DAY = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def staged(spark, rows, day):
    loaded = DAY + dt.timedelta(day)
    return staging.staged_players(raw_rows(spark, [{"team_initials": "A", "year": 2024, "_load_timestamp": loaded, **r} for r in rows]), loaded)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_merge_rewrites_only_parts_of_accepted_keys(spark, workdir, monkeypatch):
    tables = runs.TransformTables(workdir, parts=8)
    everyone = [{"player": f"P{i}", "pts": i} for i in range(100)]
    current = runs.update_current(spark, staged(spark, everyone, 0), tables)
    assert current.count() == 100
    updates = [
        [{"player": "P7", "pts": 70}, {"player": "New", "pts": 1}],
        [{"player": "P8", "pts": 1}, {"player": "P8", "pts": 2}],  # namesakes: rejected
        [{"player": "P9", "pts": 90}],
    ]
    for day, rows in enumerate(updates, 1):
        source = staged(spark, rows, day)
        expected = merge.merge_upsert(spark.createDataFrame(current.collect(), current.schema), source).table
        current = runs.update_current(spark, source, tables)
        assert same(current, expected)
    versions = [v for _, v in committed_versions(spark, tables.current)]
    written = [sum(c.startswith("part_of_8=") for c in list_children(spark, f"{tables.current}/{v}")) for v in versions]
    assert len(written) == 3 and written[0] == 8 and 1 <= written[1] <= 2 and written[2] == 1
    monkeypatch.setattr(parted, "MOST_VERSIONS", 3)
    again = runs.update_current(spark, staged(spark, [{"player": "P9", "pts": 91}], 9), tables)
    assert again.count() == 101 and parted.part_folders(spark, tables.current)[2] == 1


def test_a_merge_that_stopped_can_be_run_again(spark, workdir, monkeypatch):
    tables = runs.TransformTables(workdir, parts=4)
    runs.update_current(spark, staged(spark, [{"player": f"P{i}", "pts": i} for i in range(20)], 0), tables)
    source = staged(spark, [{"player": "P1", "pts": 11}, {"player": "P2", "pts": 12}], 1)
    before = parted.read_parts(spark, tables.current, source.schema).collect()
    write = parted.write_parts

    def stop_halfway(*args, **kwargs):
        path = write(*args, **kwargs)
        import os

        os.remove(f"{path}/_SUCCESS")  # as if the write had not come to its end
        raise RuntimeError("stopped")

    monkeypatch.setattr(parted, "write_parts", stop_halfway)
    try:
        runs.update_current(spark, source, tables)
    except RuntimeError:
        pass
    monkeypatch.undo()
    assert sorted(parted.read_parts(spark, tables.current, source.schema).collect()) == sorted(before)
    points = {r.player_name: r.points for r in runs.update_current(spark, source, tables).collect()}
    assert len(points) == 20 and (points["P1"], points["P2"], points["P3"]) == (11, 12, 3)
