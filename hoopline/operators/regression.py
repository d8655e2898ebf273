"""Linear model of season points, fitted and applied on Spark.

Features and label are imputed with 0 (NULL and NaN alike, kept in the
output). About 30% of player-seasons train the model, chosen by a seeded
hash of ``player_id`` so the split does not depend on partitioning. The fit
is MLlib's ordinary least squares with an intercept and no penalty, solved
from normal equations that executors aggregate (a 7x7 system, whatever the
row count). Scoring is a plain column expression of the fitted
coefficients, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import col_of, performance_label
from hoopline.operators.joins import broadcast_if_small
from hoopline.operators.ranking import top_one

# Model inputs, in the order of the fitted coefficients, and the label.
FEATURES = [
    "age",
    "games_played",
    "minutes_played",
    "field_goal_percentage",
    "field_goals_attempted",
    "three_point_field_goal_percentage",
    "three_point_field_goals_attempted",
]
LABEL = "points"

# Training split: rows whose hashed key falls below this percentage, with this seed.
TRAIN_PERCENT = 30
SPLIT_SEED = 101


def impute_zero(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULL (and NaN) with 0 in ``cols``, keeping their types."""
    return df.na.fill(0, subset=cols)


def in_training(key: str | Column = "player_id", seed: int = SPLIT_SEED, percent: int = TRAIN_PERCENT) -> Column:
    """True for rows in the training share.

    The first 8 hex digits of MD5('{seed}:' || key), as an integer, modulo
    100, below ``percent``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key)))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return bucket < percent


@dataclass(frozen=True)
class PointsModel:
    """Fitted intercept and coefficients (in the order of ``features``)."""

    intercept: float
    coefficients: tuple[float, ...]
    features: tuple[str, ...] = tuple(FEATURES)

    def predict(self, value=lambda name: F.col(name).cast("double")) -> Column:
        """The prediction as a column expression; ``value`` gives a feature's
        value by its name (by default that of the imputed column)."""
        total = F.lit(self.intercept)
        for name, weight in zip(self.features, self.coefficients):
            total = total + F.lit(weight) * value(name)
        return total

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept)] + list(zip(self.features, self.coefficients))


def model_inputs(staged: DataFrame) -> DataFrame:
    """The seven features, label and key of every staged row, imputed."""
    return impute_zero(staged.select(*FEATURES, LABEL, "player_id"), FEATURES + [LABEL])


def fit_points_model(staged: DataFrame) -> PointsModel:
    """Least-squares fit of points on the features over the training rows."""
    # The solver passes over the training rows more than once; keep them
    # (spilling to disk if needed) for the duration of the fit.
    train = model_inputs(staged).where(in_training()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.isEmpty():
            raise ValueError("cannot fit the points model: no row falls in the training split")
        return fit_least_squares(train, FEATURES, LABEL)
    finally:
        train.unpersist()


def fit_least_squares(train: DataFrame, features: list[str], label: str) -> PointsModel:
    """Least squares with an intercept over all rows of ``train``, none with NULLs."""
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(train)
    fitted = LinearRegression(
        featuresCol="_features",
        labelCol=label,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    ).fit(assembled)
    return PointsModel(float(fitted.intercept), tuple(float(c) for c in fitted.coefficients), tuple(features))


def player_points(staged: DataFrame, model: PointsModel | None = None) -> DataFrame:
    """Every staged row's imputed features, points and key, with its prediction."""
    model = model or fit_points_model(staged)
    inputs = model_inputs(staged)
    return inputs.select(*FEATURES, LABEL, "player_id", model.predict().alias("predicted_points"))


def model_coefficients(spark, model: PointsModel) -> DataFrame:
    """Eight rows: the intercept and one coefficient per feature."""
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def holdout_metrics(staged: DataFrame, model: PointsModel) -> DataFrame:
    """Row counts and errors on the training rows and on the other rows."""
    scored = model_inputs(staged).select(
        F.col(LABEL).cast("double").alias("y"),
        model.predict().alias("p"),
        in_training().alias("train"),
    )
    sq = (F.col("y") - F.col("p")) ** 2
    test = ~F.col("train")
    stats = scored.agg(
        F.count_if(F.col("train")).alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.sqrt(F.avg(F.when(F.col("train"), sq))).alias("rmse_train"),
        F.sqrt(F.avg(F.when(test, sq))).alias("rmse_test"),
        F.sum(F.when(test, sq)).alias("_sse"),
        (F.var_pop(F.when(test, F.col("y"))) * F.count_if(test)).alias("_sst"),
    )
    return stats.select(
        F.col("train_rows").cast("long"),
        F.col("test_rows").cast("long"),
        "rmse_train",
        "rmse_test",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2_test"),
    )


def scored_rows(staged: DataFrame, model: PointsModel) -> DataFrame:
    """Staged rows with their own prediction (same row, not joined by key)."""
    imputed = impute_zero(staged.select("*"), FEATURES)
    return imputed.select(
        *[F.col(c) for c in staged.columns if c not in FEATURES],
        model.predict().alias("predicted_points"),
    )


def prediction_residuals_by_team(staged: DataFrame, model: PointsModel) -> DataFrame:
    """Per team and season: rows, mean residual, RMSE and worst-missed player."""
    rows = scored_rows(staged, model).select(
        "team_initials",
        "season_year",
        "player_id",
        "player_name",
        (F.coalesce(F.col(LABEL), F.lit(0)).cast("double") - F.col("predicted_points")).alias("residual"),
    )
    worst = F.min(F.struct((-F.abs("residual")).alias("k"), F.col("player_id"), F.col("player_name")))
    return rows.groupBy("team_initials", "season_year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("residual").alias("mean_residual"),
        F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"),
        worst["player_name"].alias("worst_player"),
    )


def player_performance_labels(staged: DataFrame, model: PointsModel) -> DataFrame:
    """Every staged row: actual (not imputed) against predicted points, labelled."""
    rows = scored_rows(staged, model)
    return rows.select(
        "player_id",
        "player_name",
        "team_initials",
        "season_year",
        LABEL,
        "predicted_points",
        performance_label(LABEL, "predicted_points").alias("label"),
    )


def team_points(team_rows: DataFrame, points: DataFrame) -> DataFrame:
    """A team's rows left-joined with predictions on ``player_id``, labelled.

    Every matching pair is a row, as a key join defines it; ``points`` comes
    from the team's own staged rows' keys, so pairs multiply only for
    namesakes on one roster or a team-season loaded more than once.
    """
    # Keep only predictions of the team's keys first: a semi-join against the
    # team's (small, size-checked, broadcast) key set, so predictions of all
    # other players are filtered where they are read instead of shuffled.
    team_keys = broadcast_if_small(team_rows.select("player_id").where(F.col("player_id").isNotNull()).distinct())
    predictions = points.select("player_id", "predicted_points").join(team_keys, "player_id", "left_semi")
    joined = team_rows.select(
        "player_id", "player_name", F.col("season_year").alias("year"), LABEL
    ).join(predictions, "player_id", "left")
    return joined.select(
        "player_id",
        "player_name",
        "year",
        LABEL,
        "predicted_points",
        performance_label(LABEL, "predicted_points").alias("performance_vs_prediction"),
    )


def over_performers(staged: DataFrame, points: DataFrame) -> DataFrame:
    """Per season, the row with the largest predicted-minus-actual points.

    Over the inner join of staged rows and predictions on ``player_id``, the
    best pair of a staged row is its key's largest delta, so the deltas are
    reduced to one per key before joining: the join never emits the
    cross product of a repeated key. Ties go to the smallest ``player_id``.
    """
    deltas = points.groupBy("player_id").agg(
        F.max(F.col("predicted_points") - F.col(LABEL).cast("double")).alias("points_delta")
    )
    pairs = staged.select("player_id", "season_year", "team_initials", "player_name", "position", "awards").join(
        deltas, "player_id", "inner"
    )
    best = top_one(
        pairs,
        ["season_year"],
        [-F.col("points_delta"), F.col("player_id")],
        ["team_initials", "player_name", "position", "points_delta", "awards"],
    )
    return best.select("season_year", "team_initials", "player_name", "position", "points_delta", "awards").orderBy(
        "season_year"
    )


# The same results stated in DuckDB SQL, for tests. POINTS_FIT_CTES follows
# the staged CTE: it imputes the inputs, marks the training rows, builds the
# normal equations [X'X | X'y] and solves them with eight Gauss-Jordan steps;
# ``coef`` holds b = [intercept, then one weight per feature].
_F = FEATURES
POINTS_FIT_CTES = f""",
inputs AS (
  SELECT {", ".join(f"CASE WHEN isnan({c}::DOUBLE) THEN 0 ELSE coalesce({c}, 0) END AS {c}" if c in ("age", "field_goal_percentage", "three_point_field_goal_percentage") else f"coalesce({c}, 0) AS {c}" for c in _F)},
         coalesce(points, 0) AS points, player_id,
         ('0x' || substr(md5('101:' || player_id), 1, 8))::BIGINT % 100 < 30 AS train
  FROM staged
),
x AS (
  SELECT [1.0, {", ".join(f"{c}::DOUBLE" for c in _F)}] AS v, points::DOUBLE AS y FROM inputs WHERE train
),
cells AS (
  SELECT i.i AS i, j.j AS j,
         sum(CASE WHEN j.j < 8 THEN v[i.i + 1] * v[j.j + 1] ELSE v[i.i + 1] * y END) AS s
  FROM x, range(8) i(i), range(9) j(j)
  GROUP BY 1, 2
),
aug AS (
  SELECT list(r ORDER BY i) AS a FROM (SELECT i, list(s ORDER BY j) AS r FROM cells GROUP BY i)
),
solve AS (
  SELECT 0 AS k, a FROM aug
  UNION ALL
  SELECT k + 1, list_transform(a, lambda r, i: CASE WHEN i = k + 1
           THEN list_transform(r, lambda v: v / a[k + 1][k + 1])
           ELSE list_transform(range(1, 10), lambda j: r[j] - r[k + 1] * a[k + 1][j] / a[k + 1][k + 1]) END)
  FROM solve WHERE k < 8
),
coef AS (SELECT list_transform(a, lambda r: r[9]) AS b FROM solve WHERE k = 8),
scored AS (
  SELECT s.*, b[1] + {" + ".join(f"b[{n + 2}] * coalesce({c}, 0)" for n, c in enumerate(_F))} AS predicted_points
  FROM staged s, coef
)
"""

_PREDICT_INPUTS = "b[1] + " + " + ".join(f"b[{n + 2}] * {c}" for n, c in enumerate(_F))

PLAYER_POINTS_SQL = POINTS_FIT_CTES + f"""
SELECT {", ".join(_F)}, points, player_id, {_PREDICT_INPUTS} AS predicted_points
FROM inputs, coef
"""

MODEL_COEFFICIENTS_SQL = POINTS_FIT_CTES + f"""
SELECT t.term, b[t.n] AS coefficient
FROM coef, (VALUES {", ".join(f"('{t}', {n + 1})" for n, t in enumerate(["intercept"] + _F))}) t(term, n)
"""

PLAYER_PERFORMANCE_LABELS_SQL = POINTS_FIT_CTES + """
SELECT player_id, player_name, team_initials, season_year, points, predicted_points,
       CASE WHEN points > predicted_points THEN 'PLUS' WHEN points < predicted_points THEN 'MINUS'
            ELSE 'MEETS' END AS label
FROM scored
"""

TEAM_POINTS_SQL = POINTS_FIT_CTES + f"""
SELECT t.player_id, t.player_name, t.season_year AS year, t.points, p.predicted_points,
       CASE WHEN t.points > p.predicted_points THEN 'PLUS' WHEN t.points < p.predicted_points THEN 'MINUS'
            ELSE 'MEETS' END AS performance_vs_prediction
FROM staged t
LEFT JOIN (SELECT player_id, {_PREDICT_INPUTS} AS predicted_points FROM inputs, coef) p
  ON t.player_id = p.player_id
WHERE t.team_initials = 'NYK'
"""

PREDICTION_RESIDUALS_BY_TEAM_SQL = POINTS_FIT_CTES + """
SELECT team_initials, season_year, count(*) AS row_count, avg(res) AS mean_residual,
       sqrt(avg(res * res)) AS rmse,
       arg_min(player_name, {'k': -abs(res), 'id': player_id}) AS worst_player
FROM (SELECT *, coalesce(points, 0) - predicted_points AS res FROM scored)
GROUP BY team_initials, season_year
"""


OVER_PERFORMERS_SQL = POINTS_FIT_CTES + f"""
SELECT season_year, team_initials, player_name, position, points_delta, awards
FROM (
  SELECT s.season_year, s.team_initials, s.player_name, s.position, s.awards, s.player_id,
         p.predicted_points - p.points AS points_delta,
         row_number() OVER (PARTITION BY s.season_year ORDER BY p.predicted_points - p.points DESC, s.player_id) AS rn
  FROM staged s
  JOIN (SELECT player_id, points, {_PREDICT_INPUTS} AS predicted_points FROM inputs, coef) p USING (player_id)
)
WHERE rn = 1
ORDER BY season_year
"""

MODEL_HOLDOUT_METRICS_SQL = POINTS_FIT_CTES + f"""
SELECT count(*) FILTER (WHERE train) AS train_rows,
       count(*) FILTER (WHERE NOT train) AS test_rows,
       sqrt(avg(e * e) FILTER (WHERE train)) AS rmse_train,
       sqrt(avg(e * e) FILTER (WHERE NOT train)) AS rmse_test,
       1 - sum(e * e) FILTER (WHERE NOT train)
           / nullif(var_pop(y) FILTER (WHERE NOT train) * count(*) FILTER (WHERE NOT train), 0) AS r2_test
FROM (SELECT train, points::DOUBLE AS y, points - ({_PREDICT_INPUTS}) AS e FROM inputs, coef)
"""
