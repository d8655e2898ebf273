"""Incremental upsert of player-seasons keyed on ``player_id``.

The merge keeps, per key, the source version with the largest
``_load_timestamp``. Identical rows at that version collapse to one; a key
whose newest rows still differ is rejected and quarantined, and its target
rows stay as they were. Target rows of other keys are never deleted.

Per key the merge needs only two values: the largest and the smallest row
among those with the newest version. Both are ``max``/``min`` over a struct,
which Spark combines map-side, so a key holding a third of all rows is
reduced before the shuffle and no key's rows are ever gathered in one task.
The two values also merge across batches (take the max of maxima and the
min of minima), which is what the streaming upsert keeps as state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.sources.storage import checkpointed

# Earlier than any real time (0001-01-01 UTC, in microseconds): the mark of an empty target.
EARLIEST_MICROS = -62135596800000000

KEY = "player_id"
VERSION = "_load_timestamp"
STAMP = "_transform_timestamp"


def high_water_mark(target: DataFrame, column: str = STAMP) -> DataFrame:
    """One row: the largest ``column`` of ``target``; NULL when it is empty."""
    return target.agg(F.max(column).alias("high_water"))


def newer_than_target(
    source: DataFrame,
    target: DataFrame | None,
    source_column: str = STAMP,
    target_column: str | None = None,
) -> DataFrame:
    """Source rows strictly newer than the target's high-water mark.

    The mark is an uncorrelated scalar subquery, so the whole filter stays
    one plan. An empty or missing target lets every stamped row through (a
    first run), where a plain comparison with the NULL maximum would pass
    none; rows without a stamp never pass.
    """
    if target is None:
        return source
    earliest = F.timestamp_micros(F.lit(EARLIEST_MICROS))
    mark = target.agg(F.coalesce(F.max(target_column or source_column), earliest)).scalar()
    return source.where(F.col(source_column) > mark)


def version_summary(
    rows: DataFrame, key: str = KEY, version: str = VERSION, ignore: tuple[str, ...] = (STAMP,)
) -> DataFrame:
    """Per key: newest version's largest and smallest row, and that row's latest stamp.

    Columns: ``key``, ``_hi``, ``_lo`` (structs ``(v, r)`` with ``v`` the
    version in microseconds, negated in ``_lo``) and ``_stamp``.
    """
    compare = [c for c in rows.columns if c != key and c not in ignore]
    v = F.unix_micros(F.col(version))
    r = F.struct(*[F.col(c) for c in compare])
    stamp_cols = [c for c in ignore if c in rows.columns]
    # The stamp stands behind version and row, so an older row that comes
    # later does not change it.
    aggs = [
        F.max(F.struct(v.alias("v"), r.alias("r"), *[F.col(c).alias("s") for c in stamp_cols[:1]])).alias("_hi"),
        F.min(F.struct((-v).alias("v"), r.alias("r"))).alias("_lo"),
    ]
    summary = rows.groupBy(key).agg(*aggs)
    if not stamp_cols:
        return summary
    return summary.select(key, F.struct("_hi.v", "_hi.r").alias("_hi"), "_lo", F.col("_hi.s").alias("_stamp"))


def is_accepted() -> Column:
    """A key is accepted when its newest version holds a single distinct row."""
    return F.col("_hi.r").eqNullSafe(F.col("_lo.r"))


def accepted_rows(summary: DataFrame, columns: list[str], key: str = KEY) -> DataFrame:
    """One row per accepted key, with the source values, in ``columns`` order."""
    picked = summary.where(is_accepted())
    exprs = []
    for c in columns:
        if c == key:
            exprs.append(F.col(key))
        elif c == STAMP:
            exprs.append(F.col("_stamp").alias(STAMP))
        else:
            exprs.append(F.col(f"_hi.r.{c}").alias(c))
    return picked.select(*exprs)


@dataclass
class MergeResult:
    """The new table, the accepted and rejected keys, and quarantined rows."""

    table: DataFrame
    accepted_keys: DataFrame
    rejected_keys: DataFrame
    quarantined: DataFrame
    counted_source: DataFrame
    target: DataFrame | None


def merge_upsert(
    target: DataFrame | None,
    source: DataFrame,
    key: str = KEY,
    version: str = VERSION,
    high_water_column: str | None = STAMP,
) -> MergeResult:
    """Upsert ``source`` into ``target`` on ``key``.

    Only source rows newer than the target's ``high_water_column`` count
    (``None`` disables the filter). ``target=None`` is a first run. Runs one
    job at call time (the per-key summary); the returned frames are lazy.
    """
    counted = newer_than_target(source, target, high_water_column) if high_water_column else source
    # The summary feeds both the accepted rows and the anti-join that keeps
    # the other target rows; checkpointing it (to the shared checkpoint
    # folder) computes it once and cuts the lineage back to the source scan.
    summary = checkpointed(version_summary(counted, key, version))
    accepted = accepted_rows(summary, source.columns, key)
    accepted_keys = accepted.select(key)
    rejected_keys = summary.where(~is_accepted()).select(key)
    quarantined = counted.join(rejected_keys, key, "left_semi").select(*counted.columns)
    if target is None:
        table = accepted
    else:
        kept = target.join(accepted_keys, key, "left_anti").select(*target.columns)
        table = kept.unionByName(accepted.select(*target.columns))
    return MergeResult(table, accepted_keys, rejected_keys, quarantined, counted, target)


def merge_outcome_counts(result: MergeResult, key: str = KEY) -> DataFrame:
    """One row: keys inserted, replaced, rejected, and target rows kept."""
    spark = result.accepted_keys.sparkSession
    if result.target is None:
        target_keys = spark.createDataFrame([], f"{key} string")
        kept = F.lit(0)
    else:
        target_keys = result.target.select(key).distinct()
        kept = result.target.join(result.accepted_keys, key, "left_anti").agg(F.count(F.lit(1))).scalar()
    flagged = result.accepted_keys.join(
        target_keys.withColumn("_present", F.lit(True)), key, "left"
    ).agg(
        F.count_if(F.col("_present").isNull()).alias("inserted"),
        F.count_if(F.col("_present")).alias("replaced"),
    )
    rejected = result.rejected_keys.agg(F.count(F.lit(1))).scalar()
    return flagged.select(
        F.col("inserted").cast("long").alias("inserted"),
        F.col("replaced").cast("long").alias("replaced"),
        rejected.cast("long").alias("rejected"),
        kept.cast("long").alias("kept"),
    )


def merge_key_outcomes(result: MergeResult, key: str = KEY) -> DataFrame:
    """One row per key in the counted source or the target: what the merge
    did with it ('inserted', 'replaced', 'rejected' or 'kept') and how many
    source and target rows the key had."""
    source = result.counted_source.groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
    flags = result.accepted_keys.withColumn("_accepted", F.lit(True))
    if result.target is None:
        target = result.accepted_keys.sparkSession.createDataFrame([], f"{key} string, target_rows long")
    else:
        target = result.target.groupBy(key).agg(F.count(F.lit(1)).alias("target_rows"))
    keyed = source.join(target, key, "full").join(flags, key, "left")
    outcome = (
        F.when(F.col("_accepted") & F.col("target_rows").isNull(), F.lit("inserted"))
        .when(F.col("_accepted"), F.lit("replaced"))
        .when(F.col("source_rows").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("kept"))
    )
    return keyed.select(
        key,
        outcome.alias("outcome"),
        F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("long").alias("target_rows"),
    )


def players_full_refresh(source: DataFrame, key: str = KEY, version: str = VERSION) -> MergeResult:
    """Rebuild the current table from the source alone (merge into nothing)."""
    return merge_upsert(None, source, key, version, high_water_column=None)


# The same results stated in DuckDB SQL, for tests; the staged CTE is prepended where used.
_MERGE_CTES = """,
src AS (
  SELECT * FROM staged
  WHERE (SELECT max(_transform_timestamp) FROM players_current) IS NULL
     OR _transform_timestamp > (SELECT max(_transform_timestamp) FROM players_current)
),
newest AS (
  SELECT s.* FROM src s
  JOIN (SELECT player_id, max(_load_timestamp) AS m FROM src GROUP BY player_id) k
    ON s.player_id = k.player_id AND s._load_timestamp = k.m
),
dist AS (SELECT DISTINCT * FROM newest),
acc AS (SELECT player_id FROM dist GROUP BY player_id HAVING count(*) = 1),
rej AS (SELECT player_id FROM dist GROUP BY player_id HAVING count(*) > 1)
"""

PLAYERS_INCREMENTAL_MERGE_SQL = _MERGE_CTES + """
SELECT * FROM players_current WHERE player_id NOT IN (SELECT player_id FROM acc)
UNION ALL
SELECT * FROM dist WHERE player_id IN (SELECT player_id FROM acc)
"""

MERGE_OUTCOME_COUNTS_SQL = _MERGE_CTES + """
SELECT
  (SELECT count(*) FROM acc WHERE player_id NOT IN (SELECT player_id FROM players_current)) AS inserted,
  (SELECT count(*) FROM acc WHERE player_id IN (SELECT player_id FROM players_current)) AS replaced,
  (SELECT count(*) FROM rej) AS rejected,
  (SELECT count(*) FROM players_current WHERE player_id NOT IN (SELECT player_id FROM acc)) AS kept
"""

PLAYERS_FULL_REFRESH_SQL = """,
newest AS (
  SELECT s.* FROM staged s
  JOIN (SELECT player_id, max(_load_timestamp) AS m FROM staged GROUP BY player_id) k
    ON s.player_id = k.player_id AND s._load_timestamp = k.m
),
dist AS (SELECT DISTINCT * FROM newest)
SELECT * FROM dist
WHERE player_id IN (SELECT player_id FROM dist GROUP BY player_id HAVING count(*) = 1)
"""

HIGH_WATER_MARK_SQL = "SELECT max(_transform_timestamp) AS high_water FROM players_current"

HIGH_WATER_FILTER_SQL = """
SELECT * FROM player_stats_raw
WHERE (SELECT max(_load_timestamp) FROM players_current) IS NULL
   OR _load_timestamp > (SELECT max(_load_timestamp) FROM players_current)
"""

MERGE_QUARANTINE_SQL = _MERGE_CTES + """,
rej_rows AS (SELECT * FROM src WHERE player_id IN (SELECT player_id FROM rej))
SELECT * FROM rej_rows
"""

MERGE_KEY_OUTCOMES_SQL = _MERGE_CTES + """,
s AS (SELECT player_id, count(*) AS n FROM src GROUP BY player_id),
t AS (SELECT player_id, count(*) AS n FROM players_current GROUP BY player_id)
SELECT coalesce(s.player_id, t.player_id) AS player_id,
       CASE WHEN a.player_id IS NOT NULL AND t.player_id IS NULL THEN 'inserted'
            WHEN a.player_id IS NOT NULL THEN 'replaced'
            WHEN s.player_id IS NOT NULL THEN 'rejected'
            ELSE 'kept' END AS outcome,
       coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows
FROM s FULL JOIN t ON s.player_id = t.player_id
LEFT JOIN acc a ON a.player_id = coalesce(s.player_id, t.player_id)
"""
