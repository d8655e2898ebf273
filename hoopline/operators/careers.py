"""Players followed across seasons and teams.

Nothing but the name tells players apart, so namesakes share a career.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import clean_name
from hoopline.operators import regression
from hoopline.operators.compaction import STAGED_NEWEST_CTE
from hoopline.sources.storage import checkpointed


def player_careers(staged: DataFrame) -> DataFrame:
    """One row per cleaned name: first and last season, seasons and teams
    played for, games, points, and the season with most points (the earliest
    of equal ones). Sums skip NULLs and are NULL without any value."""
    rows = staged.withColumn("player_name", clean_name("player_name"))
    by_season = rows.groupBy("player_name", "season_year").agg(F.sum("points").alias("points"), F.sum("games_played").alias("games_played"))
    best = F.max(F.when(F.col("points").isNotNull(), F.struct("points", -F.col("season_year"))))
    totals = by_season.groupBy("player_name").agg(
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
        F.count(F.lit(1)).alias("seasons"),
        F.sum("games_played").alias("games_played"),
        F.sum("points").alias("points"),
        (-best["col2"]).alias("best_season"),
    )
    teams = rows.select("player_name", "team_initials").distinct().groupBy("player_name").agg(F.count(F.lit(1)).alias("teams"))
    return totals.join(teams, "player_name").select(
        "player_name", "first_season", "last_season", "seasons", "teams", "games_played", "points", "best_season"
    )


# This season's points, and what the points model reads.
FORECAST_FEATURES = [regression.LABEL, *regression.FEATURES]


def next_season_forecast(staged: DataFrame) -> DataFrame:
    """Forecast each player's points in the season after each of theirs.

    A least-squares fit of the later season's points on ``FORECAST_FEATURES``
    over all pairs of following seasons; missing values count as 0. Names that
    stand for several rows of a season are left out, as their rows cannot be
    followed. Raises ``ValueError`` if no player has two seasons in a row.
    """
    columns = ["team_initials", *FORECAST_FEATURES]
    followed = (
        staged.withColumn("player_name", clean_name("player_name"))
        .groupBy("player_name", "season_year")
        .agg(F.count(F.lit(1)).alias("rows"), *[F.first(c).alias(c) for c in columns])
        .where("rows = 1")
    )
    followed = checkpointed(followed)
    later = followed.select("player_name", (F.col("season_year") - 1).alias("season_year"), F.col("points").alias("next_points"), F.lit(True).alias("paired"))
    rows = followed.join(later, ["player_name", "season_year"], "left")
    pairs = regression.impute_zero(rows.where("paired"), [*FORECAST_FEATURES, "next_points"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if pairs.isEmpty():
            raise ValueError("cannot fit the forecast: no player has two seasons in a row")
        model = regression.fit_least_squares(pairs, FORECAST_FEATURES, "next_points")
    finally:
        pairs.unpersist()
    return rows.select("player_name", "season_year", "team_initials", "points", "next_points", _predicted(model).alias("predicted_next_points"))


def _predicted(model: regression.PointsModel) -> Column:
    return model.predict(lambda name: F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)))


# The careers stated in DuckDB SQL, for tests.
PLAYER_CAREERS_SQL = STAGED_NEWEST_CTE.rstrip() + r""",
named AS (
  SELECT *, trim(regexp_replace(player_name, '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name
  FROM staged
),
s AS (SELECT name, season_year, sum(points) AS p FROM named GROUP BY 1, 2)
SELECT name AS player_name, min(season_year) AS first_season, max(season_year) AS last_season,
       count(DISTINCT season_year) AS seasons, count(DISTINCT team_initials) AS teams,
       CAST(sum(games_played) AS BIGINT) AS games_played, CAST(sum(points) AS BIGINT) AS points,
       (SELECT s.season_year FROM s WHERE s.name = named.name AND p IS NOT NULL ORDER BY p DESC, s.season_year LIMIT 1) AS best_season
FROM named GROUP BY name
"""
