"""Models written by users: built, tested and logged in order."""

import pytest
from pyspark.sql import functions as F

from hoopline.operators.quality import Check
from hoopline.plans import jobs
from hoopline.plans.user_models import UserModel, run_user_models
from hoopline.sources.storage import read_latest


def doubled(numbers):
    return numbers.select((F.col("id") % 5 * 2).alias("id"))


def counted(doubled, numbers):
    return doubled.groupBy().agg(F.count("id").alias("n")).crossJoin(numbers.agg(F.max("id").alias("m")))


def lone(numbers):
    return numbers.where("id = 1")


@pytest.mark.parametrize("stop", [False, True])
def test_models_read_tables_and_each_other(spark, workdir, stop):
    models = [UserModel(doubled, [Check("", "unique", "id"), Check("", "not_null", "id")]), UserModel(counted), UserModel(lone)]
    log = run_user_models(spark, models, {"numbers": spark.range(10)}, workdir, stop_on_error=stop)
    got = [tuple(r) for r in log.summary(spark).collect()]
    assert got == [("doubled", "user", "table", 10, 1, 0), ("counted", "user", "table", None if stop else 1, 0, 0), ("lone", "user", "table", 1, 0, 0)]
    assert read_latest(spark, f"{workdir}/doubled").count() == 10
    assert (read_latest(spark, f"{workdir}/counted") is None) == stop


def test_wrong_names_are_refused_before_anything_is_built(spark, workdir):
    with pytest.raises(ValueError, match="unknown tables: doubled"):
        run_user_models(spark, [UserModel(lone), UserModel(counted)], {"numbers": spark.range(3)}, workdir)
    with pytest.raises(ValueError, match="more than one table named lone"):
        run_user_models(spark, [UserModel(lone), UserModel(lone)], {"numbers": spark.range(3)}, workdir)
    assert read_latest(spark, f"{workdir}/lone") is None


def test_examples_on_the_given_tables(spark, data_root):
    rows = {r.model: r for r in jobs.user_models_run(spark, f"{data_root}/sf0.001").collect()}
    assert rows["newcomers_by_season"].row_count > 0 and rows["newcomers_by_season"].failed_checks == 0


def test_transform_run_always_reaches_its_reports(spark, data_root, workdir):
    got = [tuple(r) for r in jobs.transform_run(spark, f"{data_root}/sf0.001", root=f"{workdir}/a").collect()]
    assert [r[:3] for r in got] == [("base_players", "base", "table"), ("staged_players", "staging", "table"), ("players_incremental_merge", "staging", "table"),
                                    ("team_players", "staging", "view"), ("scoring_leaders", "reporting", "view")]
    assert all(r[3] is not None for r in got) and got[1][4:] == (1, 1)
    # Views are found by later sessions.
    assert spark.newSession().table("scoring_leaders").count() == got[4][3]
    assert spark.read.parquet(f"{workdir}/a/audit").where("kind = 'check'").count() == 7
    stopped = jobs.transform_run(spark, f"{data_root}/sf0.001", stop_on_error=True, root=f"{workdir}/b").collect()
    assert [r.row_count is None for r in stopped] == [False, False, True, True, True]
