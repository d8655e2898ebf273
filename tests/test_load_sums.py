"""Sums kept per load against results worked out from all rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import raw_rows
from hoopline.operators import load_sums, regression, staging
from hoopline.sources import ingest
from hoopline.sources.summaries import BatchSummaries

DAY = dt.timedelta(days=1)


def numbers(model):
    return [model.intercept, *model.coefficients]


def test_a_newer_load_replaces_the_sums_of_the_older(spark, workdir):
    def load(day, points, names):
        at = dt.datetime(2025, 10, day, tzinfo=dt.timezone.utc)
        return [{"player": f"p{i}", "year": 2024, "team_initials": "NYK", "_load_timestamp": at, "g": i % 7, "pts": points * i} for i in names]

    old, new = raw_rows(spark, load(1, 5, range(60))), raw_rows(spark, load(2, 3, range(50)) * 2)
    sums = load_sums.load_sums(old).withColumn("batch", F.lit("a")).unionByName(load_sums.load_sums(new).withColumn("batch", F.lit("b")))
    kept = load_sums.newest_load_sums(sums)
    alone = load_sums.load_sums(new)
    assert kept.select("training_rows", "sums").collect() == alone.select("training_rows", "sums").collect()
    model = load_sums.fit_from_sums(kept)
    # Features that are 0 in every row have no weight.
    assert [bool(c) for c in model.coefficients] == [f == "games_played" for f in regression.FEATURES]


def test_without_rows(spark, workdir):
    none = raw_rows(spark, [])
    with pytest.raises(ValueError, match="training"):
        load_sums.fit_from_sums(load_sums.load_sums(none))
    assert load_sums.repeated_keys(load_sums.key_counts(none)).count() == 0
    with pytest.raises(ValueError, match="summarised"):
        BatchSummaries(ingest.LoadStore(workdir), "model_sums", load_sums.load_sums).read(spark)
