"""Per-group leaders: every row tied for first, or exactly one row.

Both are written as aggregations rather than windows. A window sends a whole
group to one task, so one team holding a third of the rows would stall a
stage; a grouped ``max`` combines map-side first, and joining the per-group
maxima back is a join against one row per group: broadcast when that table
is measured small (then the rows are never shuffled), otherwise a shuffle
join in which adaptive execution splits skewed partitions of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small

_MAX = "_group_max"


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def top_with_ties(
    df: DataFrame, group_cols: list[str], value_col: str, broadcast_max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Rows whose ``value_col`` equals their group's largest non-NULL value.

    In a group whose values are all NULL every row qualifies; otherwise NULL
    rows never do. Ties and repeated rows are all kept. The per-group maxima
    are broadcast only when there are at most ``broadcast_max_rows`` groups.
    """
    maxima = broadcast_if_small(df.groupBy(*group_cols).agg(F.max(value_col).alias(_MAX)), broadcast_max_rows)
    left = df.alias("rows")
    right = maxima.alias("maxima")
    joined = left.join(right, _null_safe_on(left, right, group_cols), "inner")
    keep = (F.col(f"rows.{value_col}") == F.col(f"maxima.{_MAX}")) | F.col(f"maxima.{_MAX}").isNull()
    return joined.where(keep).select("rows.*")


def top_one(df: DataFrame, group_cols: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """Exactly one row per group: the smallest by ``order`` (a list of keys).

    ``min`` over a struct of the sort keys and the payload is a partial
    aggregate, so a hot group is reduced map-side before the shuffle. Negate
    a numeric key to sort it descending.
    """
    key_names = [f"_k{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, key_names)], *[F.col(p) for p in payload])
    best = df.groupBy(*group_cols).agg(F.min(packed).alias("_best"))
    return best.select(*group_cols, *[F.col(f"_best.{p}").alias(p) for p in payload])


def scoring_leaders(staged: DataFrame) -> DataFrame:
    """Top scorer of every team in every season, ties and repeats kept."""
    cols = ["player_id", "player_name", "season_year", "team_initials", "points"]
    leaders = top_with_ties(staged.select(*cols), ["team_initials", "season_year"], "points")
    return leaders.select(
        "player_id", "player_name", F.col("season_year").alias("year"), "team_initials", "points"
    ).orderBy("year", "team_initials")


def league_scoring_leaders(staged: DataFrame) -> DataFrame:
    """Top scorer of each season across all teams, ties and repeats kept."""
    cols = ["player_id", "player_name", "season_year", "team_initials", "points"]
    leaders = top_with_ties(staged.select(*cols), ["season_year"], "points")
    return leaders.select(
        "player_id", "player_name", F.col("season_year").alias("year"), "team_initials", "points"
    ).orderBy("year", "team_initials", "player_id")


# The same results stated in DuckDB SQL, for tests over the staged CTE.
SCORING_LEADERS_SQL = """
SELECT player_id, player_name, season_year AS year, team_initials, points
FROM (
  SELECT *, max(points) OVER (PARTITION BY team_initials, season_year) AS m
  FROM staged
)
WHERE points = m OR m IS NULL
ORDER BY year, team_initials
"""

LEAGUE_SCORING_LEADERS_SQL = """
SELECT player_id, player_name, season_year AS year, team_initials, points
FROM (
  SELECT *, max(points) OVER (PARTITION BY season_year) AS m
  FROM staged
)
WHERE points = m OR m IS NULL
ORDER BY year, team_initials, player_id
"""
