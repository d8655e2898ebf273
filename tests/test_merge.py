"""Incremental upsert semantics on small made-up tables, plus properties."""

import datetime as dt

from pyspark.sql import functions as F

from hoopline.operators import merge, staging
from helpers import raw_rows

SCHEMA = "player_id string, value long, _load_timestamp long"


def _ts(df):
    return df.withColumn("_load_timestamp", F.timestamp_seconds("_load_timestamp"))


def _rows(df):
    return sorted(
        (r.player_id, r.value, None if r.t is None else int(r.t))
        for r in df.select("player_id", "value", F.unix_seconds("_load_timestamp").alias("t")).collect()
    )


def test_high_water_filter_then_upsert(spark):
    target = _ts(spark.createDataFrame([("a", 10, 1), ("b", 20, 2)], SCHEMA))
    source = _ts(spark.createDataFrame([("a", 11, 2), ("b", 21, 3), ("c", 30, 3), ("d", 40, 1), ("e", 50, None)], SCHEMA))
    result = merge.merge_upsert(target, source, version="_load_timestamp", high_water_column="_load_timestamp")
    assert _rows(result.table) == [("a", 10, 1), ("b", 21, 3), ("c", 30, 3)]


def test_missing_and_empty_target_are_first_runs(spark):
    source = _ts(spark.createDataFrame([("a", 11, 2), ("b", 21, 3)], SCHEMA))
    empty = _ts(spark.createDataFrame([], SCHEMA))
    first = merge.merge_upsert(None, source, version="_load_timestamp", high_water_column="_load_timestamp")
    again = merge.merge_upsert(empty, source, version="_load_timestamp", high_water_column="_load_timestamp")
    assert _rows(first.table) == _rows(again.table) == [("a", 11, 2), ("b", 21, 3)]


def test_duplicate_source_keys(spark):
    target = _ts(spark.createDataFrame([("a", 1, 1), ("b", 1, 1), ("b", 1, 1)], SCHEMA))
    source = _ts(
        spark.createDataFrame(
            [
                ("a", 5, 4), ("a", 5, 4), ("a", 6, 3),  # identical newest rows collapse
                ("b", 7, 4), ("b", 8, 4),  # differing newest rows: rejected
                ("c", 9, 2),
            ],
            SCHEMA,
        )
    )
    result = merge.merge_upsert(target, source, version="_load_timestamp", high_water_column=None)
    assert _rows(result.table) == [("a", 5, 4), ("b", 1, 1), ("b", 1, 1), ("c", 9, 2)]
    assert sorted(r.player_id for r in result.rejected_keys.collect()) == ["b"]
    assert result.quarantined.count() == 2
    counts = merge.merge_outcome_counts(result).first().asDict()
    assert counts == {"inserted": 1, "replaced": 1, "rejected": 1, "kept": 2}


def test_rows_equal_only_up_to_nulls_are_identical(spark):
    source = spark.createDataFrame(
        [("a", None, 4), ("a", None, 4)], SCHEMA
    ).transform(_ts)
    result = merge.merge_upsert(None, source, version="_load_timestamp", high_water_column=None)
    assert result.table.count() == 1


def test_merge_is_repeatable_and_idempotent(spark):
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    raw = raw_rows(
        spark,
        [
            {"player": "Ann", "team_initials": "NYK", "year": 2024, "pts": 1},
            {"player": "Bo", "team_initials": "NYK", "year": 2024, "pts": 2},
        ],
    )
    staged = staging.staged_players(raw, at)
    once = merge.merge_upsert(None, staged).table
    twice = merge.merge_upsert(once, staged, high_water_column=None).table
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    # Same inputs and run time: the high-water filter admits nothing the second time.
    third = merge.merge_upsert(once, staged)
    assert third.counted_source.count() == 0


def test_batches_equal_one_full_refresh(spark):
    at1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    at2 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    old = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    new = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    first = raw_rows(spark, [
        {"player": "Ann", "team_initials": "NYK", "year": 2024, "pts": 1, "_load_timestamp": old},
        {"player": "Bo", "team_initials": "NYK", "year": 2024, "pts": 2, "_load_timestamp": old},
    ])
    second = raw_rows(spark, [
        {"player": "Ann", "team_initials": "NYK", "year": 2024, "pts": 5, "_load_timestamp": new},
        {"player": "Cy", "team_initials": "NYK", "year": 2024, "pts": 3, "_load_timestamp": new},
    ])
    step1 = merge.merge_upsert(None, staging.staged_players(first, at1)).table
    step2 = merge.merge_upsert(step1, staging.staged_players(second, at2)).table
    full = merge.players_full_refresh(staging.staged_players(first.unionByName(second), at2)).table
    cols = [c for c in full.columns if c != "_transform_timestamp"]
    assert sorted(map(tuple, step2.select(cols).collect())) == sorted(map(tuple, full.select(cols).collect()))


def test_key_outcomes_agree_with_counts(spark, data_root):
    from hoopline.plans import jobs

    data_dir = f"{data_root}/sf0.01"
    outcomes = jobs.merge_key_outcomes(spark, data_dir)
    by = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    counts = jobs.merge_outcome_counts(spark, data_dir).first()
    assert by.get("inserted", 0) == counts.inserted
    assert by.get("replaced", 0) == counts.replaced
    assert by.get("rejected", 0) == counts.rejected
    kept_rows = outcomes.where("outcome IN ('kept', 'rejected')").agg({"target_rows": "sum"}).first()[0]
    assert kept_rows == counts.kept
