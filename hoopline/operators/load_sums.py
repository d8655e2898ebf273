"""Keeping the points model and the key test current from sums per load.

A least-squares fit needs no rows, only the sums of the products of its inputs,
and these add up over loads. Each team-season's load has its own sums, so a
newer load of a team-season takes the place of the older one without the rows
of either being read again. How often each key occurs adds up in the same way.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.regression import FEATURES, LABEL, PointsModel, impute_zero, in_training
from hoopline.operators.staging import staged_players

LOAD = ["team_initials", "season_year", "_load_timestamp"]

#: The model's inputs with the constant first and the label last.
_TERMS = [None, *FEATURES, LABEL]


def _value(term: str | None) -> Column:
    return F.lit(1.0) if term is None else F.col(term).cast("double")


def load_sums(raw: DataFrame) -> DataFrame:
    """Per load of a team-season its number of ``training_rows`` and ``sums``,
    the products of every two model inputs added up over these rows.

    Rows repeated within a load count once. A load without training rows has
    zeros, so that it still replaces an older load.
    """
    staged = staged_players(raw.distinct())
    inputs = impute_zero(staged.select(*LOAD, "player_id", *FEATURES, LABEL), [*FEATURES, LABEL])
    train = F.coalesce(in_training(), F.lit(False))
    products = [
        F.coalesce(F.sum(F.when(train, _value(a) * _value(b))), F.lit(0.0)) for i, a in enumerate(_TERMS) for b in _TERMS[i:]
    ]
    return inputs.groupBy(*LOAD).agg(F.count_if(train).alias("training_rows"), F.array(*products).alias("sums"))


def newest_load_sums(sums: DataFrame) -> DataFrame:
    """The sums of each team-season's newest load. A load that came in
    several batches counts once, by the last of them."""
    newest = F.max(F.struct("_load_timestamp", "batch", "training_rows", "sums")).alias("newest")
    return sums.groupBy("team_initials", "season_year").agg(newest).select("team_initials", "season_year", "newest.*")


def fit_from_sums(sums: DataFrame) -> PointsModel:
    """The least-squares fit over all rows that went into ``sums``.

    One row of 45 numbers reaches the driver, however many rows and loads there
    are. A feature that never varies gets the weight 0.
    """
    size = len(_TERMS)
    pairs = size * (size + 1) // 2
    total = sums.agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(pairs)]).first()
    if not total[0]:
        raise ValueError("cannot fit the points model: no row falls in the training split")
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = total
    rows, means = products[0, 0], products[0, 1:] / products[0, 0]
    spread = products[1:, 1:] - np.triu(np.outer(means, means)) * rows
    spread = np.triu(spread) + np.triu(spread, 1).T
    # Features differ in size by orders of magnitude; scaled ones solve exactly.
    squares = np.diag(products)[1:-1]
    varies = np.diag(spread)[:-1] > 1e-12 * squares
    scale = np.where(varies, np.sqrt(np.where(varies, np.diag(spread)[:-1], 1.0)), np.inf)
    matrix = spread[:-1, :-1] / np.outer(scale, scale)
    weights = np.linalg.lstsq(matrix, spread[:-1, -1] / scale, rcond=1e-12)[0] / scale
    return PointsModel(float(means[-1] - weights @ means[:-1]), tuple(weights.tolist()))


def key_counts(raw: DataFrame) -> DataFrame:
    """How often each ``player_id`` occurs among the staged rows of a batch."""
    return staged_players(raw).groupBy("player_id").agg(F.count(F.lit(1)).alias("occurrences"))


def repeated_keys(counts: DataFrame) -> DataFrame:
    """The keys that occur more than once over all batches, as
    :func:`~hoopline.operators.quality.check_unique` finds them in the rows."""
    totals = counts.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(F.sum("occurrences").alias("occurrences"))
    return totals.where(F.col("occurrences") > 1)
