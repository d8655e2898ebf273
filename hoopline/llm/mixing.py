"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, scaled by its quality weight
(Efraimidis-Spirakis): documents in ascending order of their keys are a
weighted sample of their source. A source whose budget exceeds its size is
taken whole as often as it fits, and only the rest is sampled.

No source is sorted in one place. The words of each source are first summed
by ranges of keys; only the range in which the budget runs out is sorted, and
a document is then taken or not by comparing its key with the source's limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.operators.joins import broadcast_if_small
from hoopline.sources.storage import checkpointed

#: Ranges that the keys of a source are summed by.
KEY_RANGES = 1 << 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Weight between 0.1 and 1: the share of characters that are neither
    digits nor symbols, squared. 0.1 for null and empty texts."""
    plain = F.length(F.translate(text, "0123456789#$%&*@+=<>|^~_\\/{}[]!", ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.pow(plain / F.nullif(F.length(text), F.lit(0)), F.lit(2.0)), F.lit(0.1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """``target`` words of each ``source`` from its ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    the total of all sizes by them. No target exceeds ``max_epochs`` times the
    source's size; what is cut off is shared among the others by weight.
    """
    every = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = F.col("source_size") * float(max_epochs)
    by_limit = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("total", F.sum("source_size").over(every).cast("double"))
        .withColumn("limit", limit)
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        # The sources that fill up come first; the first that does not sets the level.
        .withColumn("level", F.coalesce(F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", F.isnull("source"), "source", "level"))).over(every)["level"], F.lit(float("inf"))))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``document`` (the input row), ``size`` (its words), ``source_size``
    and ``target`` (of its source, see :func:`source_targets`), and ``taken``
    (words taken: a multiple of ``size``, at most ``max_epochs`` times it).
    ``quality`` gives positive weights by the columns of ``documents``
    (default: :func:`text_quality`). Whole documents are taken, so a source
    misses its target by at most about half a document. Null texts have no
    words and are never taken; a null source is a source. The draw depends on
    ``seed``, ``doc_id`` and text alone, so reruns agree; identical rows are
    taken together.
    """
    quality = text_quality(F.col("text")) if quality is None else quality
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    drawn = documents.select(
        F.struct(*[documents[c] for c in documents.columns]).alias("document"),
        F.col("source").alias("source"),
        word_count(F.col("text")).alias("size"),
        (-F.log(uniform) / quality).alias("draw"),
    ).withColumn("range", F.floor((1 - F.exp(-F.col("draw"))) * KEY_RANGES))
    # Texts are read once for all sums and once for the result.
    draws = checkpointed(drawn.select("source", "range", "draw", "size"))
    by_range = draws.groupBy("source", "range").agg(F.sum("size").alias("words"))
    by_range = broadcast_if_small(by_range)
    plan = source_targets(by_range.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    plan = broadcast_if_small(
        plan.withColumn("epochs", F.coalesce(F.least(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(max_epochs)), F.lit(0)))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
    )
    limits = plan.join(_last_draw(draws, by_range, plan), _same("source", "limit_source"), "left")
    limits = broadcast_if_small(
        limits.select(F.col("source").alias("limit_source"), "source_size", "target", "epochs", F.coalesce("last_draw", F.lit(-1.0)).alias("last_draw"))
    )
    sampled = F.when((F.col("draw") <= F.col("last_draw")) & (F.col("epochs") < max_epochs), 1).otherwise(0)
    return drawn.join(limits, _same("source", "limit_source"), "left").select(
        "document", "size", "source_size", "target", (F.col("size") * (F.col("epochs") + sampled)).alias("taken")
    )


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def _last_draw(draws: DataFrame, by_range: DataFrame, plan: DataFrame) -> DataFrame:
    """The largest key that each source's sample takes: the sum of sizes up
    to it comes nearest to the words left after whole epochs."""
    upward = Window.partitionBy("source").orderBy("range")
    rest = plan.select(F.col("source").alias("rest_source"), "rest").where("rest > 0")
    crossed = broadcast_if_small(
        by_range.withColumn("before", F.sum("words").over(upward) - F.col("words"))
        .join(rest, _same("source", "rest_source"))
        .where("before < rest and rest <= before + words")
        .select("rest_source", F.col("range").alias("rest_range"), "before", "rest")
    )
    within = Window.partitionBy("rest_source").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    missed = F.abs(F.col("before") + F.sum("size").over(within) - F.col("rest"))
    inside = (
        draws.join(crossed, _same("source", "rest_source") & (F.col("range") == F.col("rest_range")))
        .withColumn("missed", missed)
    )
    nearest = F.min(F.struct("missed", "draw"))
    found = inside.groupBy("rest_source").agg(nearest.alias("nearest"), F.first("rest_range").alias("edge"), F.first(F.col("rest") - F.col("before")).alias("left_out"))
    # Taking nothing of the range can come nearest too: its lower edge then
    # stands for the last key, a little lower so that no key of it is taken.
    edge = -F.log1p(-F.col("edge") / KEY_RANGES) * (1 - 1e-12)
    return found.select(
        F.col("rest_source").alias("limit_source"),
        F.when(F.col("nearest.missed") < F.col("left_out"), F.col("nearest.draw")).otherwise(edge).alias("last_draw"),
    )


def source_mix(spark, data_dir: str) -> DataFrame:
    """How many words the mix takes of each row of ``documents``."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")
