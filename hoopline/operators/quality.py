"""Data tests: each check is a query that returns the violating rows.

``check_suite`` turns a list of checks into one status table. Not-null and
only-value checks of one model share a single aggregation pass
(``count_if``); a uniqueness check is a grouped count, combined map-side.
A check whose status is ``error`` blocks the models that depend on the
checked model; ``warn`` only reports.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.staging import FOCUS_TEAM

PASS, WARN, ERROR = "pass", "warn", "error"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value of ``column`` that occurs more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_only_value(df: DataFrame, column: str, value: str = FOCUS_TEAM) -> DataFrame:
    """Rows whose ``column`` differs from ``value``; NULL passes."""
    return df.where(F.col(column) != F.lit(value))


@dataclass(frozen=True)
class Check:
    """One data test on one model."""

    model: str
    check_name: str
    column_name: str
    severity: str = ERROR
    value: str | None = None


# The project's nine data tests: (model, test, column, severity).
PROJECT_CHECKS = [
    Check("staged_players", "unique", "player_id", ERROR),
    Check("staged_players", "not_null", "player_id", ERROR),
    Check("staged_players", "only_value", "team_initials", WARN, FOCUS_TEAM),
    Check("players_incremental_merge", "unique", "player_id", ERROR),
    Check("players_incremental_merge", "unique", "team_initials", ERROR),
    Check("players_incremental_merge", "not_null", "player_id", ERROR),
    Check("team_players", "only_value", "team_initials", ERROR, FOCUS_TEAM),
    Check("player_points", "not_null", "player_id", ERROR),
    Check("player_points", "unique", "player_id", ERROR),
]


def _labelled(df: DataFrame, check: Check, failures) -> DataFrame:
    return df.select(
        F.lit(check.model).alias("model"),
        F.lit(check.check_name).alias("check_name"),
        F.lit(check.column_name).alias("column_name"),
        F.lit(check.severity).alias("severity"),
        failures.cast("long").alias("failures"),
    )


def _row_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Not-null and only-value counts of one model in one pass."""
    aggs = []
    for i, c in enumerate(checks):
        col = F.col(c.column_name)
        cond = col.isNull() if c.check_name == "not_null" else (col.isNotNull() & (col != F.lit(c.value)))
        aggs.append(F.count_if(cond).alias(f"_f{i}"))
    counts = df.agg(*aggs)
    return reduce(
        DataFrame.unionByName, [_labelled(counts, c, F.col(f"_f{i}")) for i, c in enumerate(checks)]
    )


def check_failures(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Failure count per check: (model, check_name, column_name, severity, failures)."""
    parts = []
    for model in dict.fromkeys(c.model for c in checks):
        df = models[model]
        per_row = [c for c in checks if c.model == model and c.check_name in ("not_null", "only_value")]
        if per_row:
            parts.append(_row_checks(df, per_row))
        for c in checks:
            if c.model == model and c.check_name == "unique":
                counted = check_unique(df, c.column_name).agg(F.count(F.lit(1)).alias("_n"))
                parts.append(_labelled(counted, c, F.col("_n")))
    return reduce(DataFrame.unionByName, parts)


def with_status(failures: DataFrame) -> DataFrame:
    """Add ``status``: 'pass' without failures, otherwise the severity."""
    return failures.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit(PASS)).otherwise(F.col("severity"))
    )


def check_suite(models: dict[str, DataFrame], checks: list[Check] = PROJECT_CHECKS) -> DataFrame:
    """Failures and status per check."""
    return with_status(check_failures(models, checks))


def blocked_models(status_rows: list, dependents: dict[str, list[str]]) -> set[str]:
    """Models to skip: every dependent of a model with an ``error`` check."""
    failed = {r["model"] for r in status_rows if r["status"] == ERROR}
    blocked: set[str] = set()
    frontier = list(failed)
    while frontier:
        m = frontier.pop()
        for d in dependents.get(m, []):
            if d not in blocked:
                blocked.add(d)
                frontier.append(d)
    return blocked


# The same results stated in DuckDB SQL, for tests; the staged CTE is prepended where used.
CHECK_UNIQUE_PLAYER_ID_SQL = """
SELECT player_id, count(*) AS occurrences FROM staged
WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) > 1
"""

CHECK_NULL_PLAYER_NAMES_SQL = "SELECT * FROM player_stats_raw WHERE player IS NULL"

CHECK_ONLY_TEAM_SQL = "SELECT * FROM staged WHERE team_initials <> 'NYK'"

DATA_QUALITY_SUITE_SQL = """,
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
merged AS (
  SELECT * FROM players_current WHERE player_id NOT IN (SELECT player_id FROM acc)
  UNION ALL SELECT * FROM dist WHERE player_id IN (SELECT player_id FROM acc)
),
f AS (
  SELECT 'staged_players' AS model, 'unique' AS check_name, 'player_id' AS column_name, 'error' AS severity,
         (SELECT count(*) FROM (SELECT player_id FROM staged WHERE player_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'staged_players', 'not_null', 'player_id', 'error',
         (SELECT count(*) FROM staged WHERE player_id IS NULL)
  UNION ALL SELECT 'staged_players', 'only_value', 'team_initials', 'warn',
         (SELECT count(*) FROM staged WHERE team_initials <> 'NYK')
  UNION ALL SELECT 'players_incremental_merge', 'unique', 'player_id', 'error',
         (SELECT count(*) FROM (SELECT player_id FROM merged WHERE player_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'players_incremental_merge', 'unique', 'team_initials', 'error',
         (SELECT count(*) FROM (SELECT team_initials FROM merged WHERE team_initials IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'players_incremental_merge', 'not_null', 'player_id', 'error',
         (SELECT count(*) FROM merged WHERE player_id IS NULL)
  UNION ALL SELECT 'team_players', 'only_value', 'team_initials', 'error',
         (SELECT count(*) FROM staged WHERE team_initials = 'NYK' AND team_initials <> 'NYK')
  UNION ALL SELECT 'player_points', 'not_null', 'player_id', 'error',
         (SELECT count(*) FROM staged WHERE player_id IS NULL)
  UNION ALL SELECT 'player_points', 'unique', 'player_id', 'error',
         (SELECT count(*) FROM (SELECT player_id FROM staged WHERE player_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
)
SELECT model, check_name, column_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM f
"""
