"""Consistency reports over the raw and current player tables.

All are grouped aggregations. Where a report needs distinct rows per group
(``duplicate_loads``) it aggregates twice: first by the full row, which Spark
combines map-side and so collapses repeated loads before they shuffle, then
by the group. No group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.layout import RAW_COLUMNS
from hoopline.operators.staging import TOTALS_LABEL


def totals_reconciliation(raw: DataFrame) -> DataFrame:
    """Per load of a team-season: do the players' points add up to the totals row?"""
    is_total = F.coalesce(F.col("player") == F.lit(TOTALS_LABEL), F.lit(False))
    grouped = raw.groupBy("team_initials", "year", "_load_timestamp").agg(
        F.count_if(~is_total).alias("player_rows"),
        F.count_if(is_total).alias("totals_rows"),
        F.sum(F.when(~is_total, F.col("pts"))).alias("players_points"),
        F.sum(F.when(is_total, F.col("pts"))).alias("totals_points"),
    )
    matches = (F.col("totals_rows") > 0) & F.coalesce(
        F.col("players_points") == F.col("totals_points"), F.lit(False)
    )
    return grouped.select(
        "team_initials",
        "year",
        "_load_timestamp",
        F.col("player_rows").cast("long"),
        F.col("totals_rows").cast("long"),
        "players_points",
        "totals_points",
        matches.alias("matches"),
    )


def duplicate_loads(raw: DataFrame) -> DataFrame:
    """Team-seasons loaded more than once, or holding repeated rows."""
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_group = distinct_rows.groupBy("team_initials", "year").agg(
        F.count_distinct("_load_timestamp").alias("loads"),
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_group.where(
        (F.col("loads") > 1) | (F.col("row_count") > F.col("distinct_rows"))
    ).select(
        "team_initials",
        "year",
        F.col("loads").cast("long"),
        F.col("row_count").cast("long"),
        F.col("distinct_rows").cast("long"),
    )


def points_revisions(raw: DataFrame) -> DataFrame:
    """Player-seasons whose raw rows disagree on points."""
    players = raw.where(F.col("player") != F.lit(TOTALS_LABEL))
    grouped = players.groupBy("team_initials", "year", "player").agg(
        F.count_distinct("pts").alias("distinct_points"),
        F.min("pts").alias("min_points"),
        F.max("pts").alias("max_points"),
        F.count_distinct("_load_timestamp").alias("loads"),
    )
    return grouped.where(F.col("distinct_points") > 1).select(
        "team_initials",
        "year",
        F.col("player").alias("player_name"),
        F.col("distinct_points").cast("long"),
        "min_points",
        "max_points",
        F.col("loads").cast("long"),
    )


def orphaned_target_keys(current: DataFrame, staged: DataFrame) -> DataFrame:
    """Current rows whose key no staged row produces any more."""
    return current.join(staged.select("player_id").distinct(), "player_id", "left_anti").select(
        "player_id", "player_name", "season_year", "team_initials", "_transform_timestamp"
    )


def approx_distinct_players_by_season(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per season, with exact row counts.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps
    estimates well within 5% of the truth.
    """
    return staged.groupBy("season_year").agg(
        F.approx_count_distinct("player_name", rsd).cast("double").alias("players_estimate"),
        F.count(F.lit(1)).alias("row_count"),
    )


def points_percentiles_by_season(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of points per season.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the aggregate is partial and bounded in memory; its rank error is
    ``1 / accuracy`` of the group size.
    """
    quantiles = F.percentile_approx("points", [0.5, 0.9, 0.99], accuracy)
    grouped = staged.where(F.col("points").isNotNull()).groupBy("season_year").agg(
        F.count(F.lit(1)).alias("n"), quantiles.alias("_q")
    )
    return grouped.select(
        "season_year",
        F.col("n").cast("long"),
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def team_season_summary(staged: DataFrame) -> DataFrame:
    """Per team and season: roster size, points, best scorer's points, ages.

    ``players`` counts distinct names (exact text); ``top_points`` is the
    largest non-NULL points; averages skip NULLs.
    """
    return staged.groupBy("team_initials", "season_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("player_name").alias("players"),
        F.sum("points").alias("total_points"),
        F.max("points").alias("top_points"),
        F.avg("age").alias("avg_age"),
        F.sum("minutes_played").alias("total_minutes"),
    ).select(
        "team_initials",
        "season_year",
        F.col("rows").cast("long"),
        F.col("players").cast("long"),
        "total_points",
        "top_points",
        "avg_age",
        "total_minutes",
    )


def reload_candidates(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Team-seasons whose newest successful page fetch is later than their
    newest raw load (or that were never loaded): their landing file should be
    extracted and loaded again."""
    fetched = (
        pages.where(F.col("error").isNull())
        .groupBy("team_initials", F.col("season").alias("year"))
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    loaded = raw.groupBy("team_initials", "year").agg(F.max("_load_timestamp").alias("last_loaded_at"))
    joined = fetched.join(loaded, ["team_initials", "year"], "left")
    stale = F.col("last_loaded_at").isNull() | (F.col("last_fetched_at") > F.col("last_loaded_at"))
    return joined.where(stale).select("team_initials", "year", "last_fetched_at", "last_loaded_at")


# The same results stated in DuckDB SQL, for tests (the staged CTE is prepended where used).
TOTALS_RECONCILIATION_SQL = """
SELECT team_initials, year, _load_timestamp,
       count(*) FILTER (WHERE player IS NULL OR player <> 'Team Totals') AS player_rows,
       count(*) FILTER (WHERE player = 'Team Totals') AS totals_rows,
       sum(pts) FILTER (WHERE player IS NULL OR player <> 'Team Totals') AS players_points,
       sum(pts) FILTER (WHERE player = 'Team Totals') AS totals_points,
       coalesce(count(*) FILTER (WHERE player = 'Team Totals') > 0
                AND sum(pts) FILTER (WHERE player IS NULL OR player <> 'Team Totals')
                    = sum(pts) FILTER (WHERE player = 'Team Totals'), false) AS matches
FROM player_stats_raw
GROUP BY team_initials, year, _load_timestamp
"""

DUPLICATE_LOADS_SQL = """
WITH d AS (
  SELECT team_initials, year, _load_timestamp, count(*) AS n
  FROM player_stats_raw
  GROUP BY ALL_COLUMNS
)
SELECT team_initials, year, count(DISTINCT _load_timestamp) AS loads,
       sum(n)::BIGINT AS row_count, count(*) AS distinct_rows
FROM d
GROUP BY team_initials, year
HAVING count(DISTINCT _load_timestamp) > 1 OR sum(n) > count(*)
""".replace("GROUP BY ALL_COLUMNS", "GROUP BY " + ", ".join(RAW_COLUMNS))

POINTS_REVISIONS_SQL = """
SELECT team_initials, year, player AS player_name,
       count(DISTINCT pts) AS distinct_points, min(pts) AS min_points, max(pts) AS max_points,
       count(DISTINCT _load_timestamp) AS loads
FROM player_stats_raw
WHERE player <> 'Team Totals'
GROUP BY team_initials, year, player
HAVING count(DISTINCT pts) > 1
"""

ORPHANED_TARGET_KEYS_SQL = """
SELECT player_id, player_name, season_year, team_initials, _transform_timestamp
FROM players_current c
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.player_id = c.player_id)
"""


TEAM_SEASON_SUMMARY_SQL = """
SELECT team_initials, season_year, count(*) AS rows, count(DISTINCT player_name) AS players,
       sum(points) AS total_points, max(points) AS top_points, avg(age) AS avg_age,
       sum(minutes_played) AS total_minutes
FROM staged
GROUP BY team_initials, season_year
"""

RELOAD_CANDIDATES_SQL = """
WITH f AS (
  SELECT team_initials, season AS year, max(fetched_at) AS last_fetched_at
  FROM team_pages WHERE error IS NULL GROUP BY 1, 2
), l AS (
  SELECT team_initials, year, max(_load_timestamp) AS last_loaded_at
  FROM player_stats_raw GROUP BY 1, 2
)
SELECT f.team_initials, f.year, f.last_fetched_at, l.last_loaded_at
FROM f LEFT JOIN l ON f.team_initials = l.team_initials AND f.year = l.year
WHERE l.last_loaded_at IS NULL OR f.last_fetched_at > l.last_loaded_at
"""
