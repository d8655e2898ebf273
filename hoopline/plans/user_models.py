"""Models that users write themselves.

A user model is a function from named tables to a new one:

    def veterans(staged_players):
        return staged_players.where("age >= 35")

    run_user_models(spark, [UserModel(veterans)], tables, root)

Its parameters name the tables it reads: given ones, or models before it in
the list. The run writes each model as a table, tests it, and logs both as
for the project's own models.
"""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.operators import quality
from hoopline.plans.runs import RunLog, write_observed
from hoopline.sources.storage import write_version


@dataclass(frozen=True)
class UserModel:
    """A model, called as its function is, and its data tests
    (``check_name``, ``column_name``, ``severity``, ``value``)."""

    build: Callable[..., DataFrame]
    checks: Sequence[quality.Check] = ()

    @property
    def name(self) -> str:
        return self.build.__name__

    @property
    def inputs(self) -> list[str]:
        return list(inspect.signature(self.build).parameters)


def run_user_models(
    spark: SparkSession, models: Sequence[UserModel], tables: Mapping[str, DataFrame], root: str, stop_on_error: bool = False
) -> RunLog:
    """Build ``models`` in order, each as a new version of the table ``root/name``.

    With ``stop_on_error``, models that read one with a failed error-level
    test are skipped, and so are those that read a skipped one. Raises
    ``ValueError`` before anything is built if a model reads an unknown table
    or takes the name of another.
    """
    known = set(tables)
    for model in models:
        if missing := set(model.inputs) - known:
            raise ValueError(f"{model.name} reads unknown tables: {', '.join(sorted(missing))}")
        if model.name in known:
            raise ValueError(f"there is more than one table named {model.name}")
        known.add(model.name)
    built, log = dict(tables), RunLog(block_dependents=stop_on_error)
    for model in models:
        log.layers[model.name] = ("user", "table")
        started = dt.datetime.now(dt.timezone.utc)
        if not set(model.inputs) <= set(built):
            log.model(model.name, "skipped", None, started)
            continue
        result = model.build(**{name: built[name] for name in model.inputs})
        path, rows = write_observed(lambda observe: write_version(observe(result), f"{root}/{model.name}"))
        log.model(model.name, "success", rows, started)
        written, failed = spark.read.parquet(path), False
        if model.checks:
            checks = [quality.Check(model.name, c.check_name, c.column_name, c.severity, c.value) for c in model.checks]
            found = [r.asDict() for r in quality.check_suite({model.name: written}, checks).collect()]
            log.checks(found, started)
            failed = any(r["status"] == quality.ERROR for r in found)
        if not (failed and stop_on_error):
            built[model.name] = written
    return log


# Two models to start from.


def first_seasons(staged_players: DataFrame) -> DataFrame:
    """Players' rows in the season they first appear in."""
    first = staged_players.groupBy("player_name").agg(F.min("season_year").alias("season_year"))
    return staged_players.join(first, ["player_name", "season_year"])


def newcomers_by_season(first_seasons: DataFrame) -> DataFrame:
    """How many players each season brought, and the points they scored."""
    return first_seasons.groupBy("season_year").agg(F.count_distinct("player_name").alias("players"), F.sum("points").alias("points"))


EXAMPLES = [
    UserModel(first_seasons, [quality.Check("", "not_null", "player_id"), quality.Check("", "unique", "player_id", quality.WARN)]),
    UserModel(newcomers_by_season, [quality.Check("", "unique", "season_year")]),
]
