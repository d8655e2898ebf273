"""The points model against a brute-force least-squares fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopline.operators import regression
from hoopline.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fit_and_predictions_match_numpy(spark, data_root, scale):
    staged = jobs.staged_players(spark, f"{data_root}/{scale}")
    model = regression.fit_points_model(staged)
    pdf = regression.model_inputs(staged).withColumn("train", regression.in_training()).toPandas()
    train = pdf[pdf.train]
    x = np.column_stack([np.ones(len(train))] + [train[f].astype(float) for f in regression.FEATURES])
    beta = np.linalg.lstsq(x, train["points"].astype(float), rcond=None)[0]
    assert np.allclose([model.intercept, *model.coefficients], beta, rtol=1e-8, atol=1e-8)
    scored = regression.player_points(staged, model).toPandas()
    x_all = np.column_stack([np.ones(len(pdf))] + [pdf[f].astype(float) for f in regression.FEATURES])
    assert np.allclose(scored.predicted_points.to_numpy(), x_all @ beta, atol=1e-7)
    assert scored.points.isna().sum() == 0 and scored.age.isna().sum() == 0


def test_split_is_about_thirty_percent_and_partition_free(spark, data_root):
    staged = jobs.staged_players(spark, f"{data_root}/sf0.01")
    flags = staged.select("player_id", regression.in_training().alias("t"))
    share = flags.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert 0.25 < share < 0.35
    again = staged.repartition(3).select("player_id", regression.in_training().alias("t"))
    assert flags.exceptAll(again).count() == 0


def test_holdout_metrics_match_numpy(spark, data_root):
    staged = jobs.staged_players(spark, f"{data_root}/sf0.01")
    model = regression.fit_points_model(staged)
    m = regression.holdout_metrics(staged, model).first()
    pdf = regression.model_inputs(staged).withColumn("train", regression.in_training()).toPandas()
    pred = model.intercept + sum(w * pdf[f].astype(float) for f, w in zip(regression.FEATURES, model.coefficients))
    err = pdf.points.astype(float) - pred
    test = ~pdf.train
    assert m.train_rows == int(pdf.train.sum()) and m.test_rows == int(test.sum())
    assert m.rmse_test == pytest.approx(float(np.sqrt((err[test] ** 2).mean())))
    y = pdf.points[test].astype(float)
    assert m.r2_test == pytest.approx(1 - float((err[test] ** 2).sum() / ((y - y.mean()) ** 2).sum()))


def test_no_training_rows_fails_clearly(spark):
    staged = spark.createDataFrame(
        [(1.0, 1, 1, 0.5, 1, 0.5, 1, 1, "x")],
        "age double, games_played long, minutes_played long, field_goal_percentage double, "
        "field_goals_attempted long, three_point_field_goal_percentage double, "
        "three_point_field_goals_attempted long, points long, player_id string",
    ).where("false")
    with pytest.raises(ValueError, match="training"):
        regression.fit_points_model(staged)


def test_residuals_and_labels(spark, data_root):
    staged = jobs.staged_players(spark, f"{data_root}/sf0.01")
    model = regression.fit_points_model(staged)
    labels = regression.player_performance_labels(staged, model).toPandas()
    assert len(labels) == staged.count()
    plus = labels[labels.label == "PLUS"]
    assert (plus.points > plus.predicted_points).all()
    assert (labels[labels.points.isna()].label == "MEETS").all()
    by_team = regression.prediction_residuals_by_team(staged, model).toPandas()
    assert by_team.row_count.sum() == len(labels)
