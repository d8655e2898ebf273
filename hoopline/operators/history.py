"""Which versions of each player-season the current table has held.

The history is rebuilt from the rows that each merge run took in. A run takes
at most one row per key, so a key never has more rows than there were runs,
and ordering them by run is safe however many rows a run repeats.

A key's rows are dealt to one task, so that picking each run's row and ordering
the runs share one shuffle. Keys with uncommonly many rows are first cut down to
a row a run where they lie, and dealt after that; so are all keys where runs
repeat most rows, as that leaves less to deal than a second shuffle adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopline.functions.layout import STAGED_COLUMNS
from hoopline.operators.merge import KEY, STAMP, VERSION, is_accepted

_ROW = [c for c in STAGED_COLUMNS if c != KEY]
_CONTENT = [c for c in _ROW if c not in (VERSION, "_load_date", STAMP)]

#: A key is crowded with more rows than this and a thousandth of all rows.
CROWD = 1000


def current_table_history(inputs: DataFrame) -> DataFrame:
    """One row per version of each ``player_id``, in the order of runs.

    ``inputs`` are staged rows with the ``run_id`` that took them in. Per run
    and key the newest load counts; if it holds differing rows, the run
    rejects the key and its row stays. A version starts where anything but the
    times differs from the row held before, so a return to earlier values is a
    new version. ``replaced_by_run_id`` is null for the version still held.
    """
    key = F.xxhash64(KEY)
    rows, taken, common = inputs.agg(
        F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64(KEY, "run_id")), F.call_function("approx_top_k", key, F.lit(1000), F.lit(10_000))
    ).first()
    if rows > 2 * taken:
        return _versions(inputs)
    crowded = [x["item"] for x in common if x["count"] > CROWD + rows / 1000]
    versions = _versions(inputs.where(~key.isin(crowded)).repartition(KEY))
    return versions.union(_versions(inputs.where(key.isin(crowded)))) if crowded else versions


def _versions(inputs: DataFrame) -> DataFrame:
    version, row = F.unix_micros(F.col(VERSION)), F.struct(*_ROW)
    newest = inputs.groupBy(KEY, "run_id").agg(
        F.max(F.struct(version.alias("v"), row.alias("r"))).alias("_hi"),
        F.min(F.struct((-version).alias("v"), row.alias("r"))).alias("_lo"),
    )
    by_run = Window.partitionBy(KEY).orderBy("run_id")
    content = F.struct(*_CONTENT)
    starts = (
        newest.where(is_accepted())
        .select(KEY, "run_id", "_hi.r.*")
        .withColumn("_held", F.lag(content).over(by_run))
        .where(~content.eqNullSafe(F.col("_held")))
    )
    return starts.select(
        KEY,
        F.row_number().over(by_run).cast("long").alias("version"),
        "run_id",
        F.lead("run_id").over(by_run).alias("replaced_by_run_id"),
        *_ROW,
    )


# The same result stated in DuckDB SQL, for tests.
CURRENT_TABLE_HISTORY_SQL = f"""
WITH newest AS (
  SELECT DISTINCT m.* FROM merge_inputs m
  JOIN (SELECT run_id, player_id, max(_load_timestamp) AS t FROM merge_inputs GROUP BY run_id, player_id) k
    ON m.run_id = k.run_id AND m.player_id = k.player_id AND m._load_timestamp = k.t
),
taken AS (
  SELECT *, row({", ".join(_CONTENT)}) AS content FROM newest
  QUALIFY count(*) OVER (PARTITION BY run_id, player_id) = 1
),
starts AS (
  SELECT * FROM taken
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY player_id ORDER BY run_id)
)
SELECT player_id, row_number() OVER w AS version, run_id, lead(run_id) OVER w AS replaced_by_run_id, {", ".join(_ROW)}
FROM starts WINDOW w AS (PARTITION BY player_id ORDER BY run_id)
"""
