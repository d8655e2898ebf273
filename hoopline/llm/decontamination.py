"""Finding benchmark items in a corpus, also with other numbers or names.

Texts are reduced to templates, word by word: numbers, names (capitalised
words) and units of measure become typed placeholders, and other words lose
their punctuation. Windows of template words, and windows of the words
themselves in lower case, are joined on their hash; where one matches, the item is laid over the document at that place and
compared word by word, and each value of the item must have been replaced by
the same value throughout. What several places hold of an item is added up.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.joins import broadcast_if_small

WINDOW = 8
#: Units of measure and currency, as written in word problems.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl dl l s sec secs min mins h hr hrs "
    "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees"
).split()

#: Signs left out of words.
_SIGNS = ".,;:!?\"'`()[]{}<>*_/\\|=+-$%&\u20ac\u00a3\u00a1\u00bf\u2013\u2014\u2018\u2019\u201c\u201d\u2026\u00ab\u00bb"


def bare_words(text: Column) -> Column:
    """The words of a text without punctuation and currency signs."""
    return F.split(F.translate(text, _SIGNS, ""), r"\s+")


def template(words: Column) -> Column:
    """``#`` for words that start with a digit, ``@`` for those with a capital
    letter, ``~`` for units; the others as they are."""
    return F.transform(
        words,
        lambda word: F.when((word >= "0") & (word < ":"), "#").when(word != F.lower(word), "@").when(word.isin(UNITS), "~").otherwise(word),
    )


def _windows(words: Column) -> Column:
    """Place and hash of all ``WINDOW`` consecutive words, which come hashed."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, F.lit(WINDOW))).alias("window")))


def _lower(words: Column) -> Column:
    return F.transform(words, F.lower)


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _in_runs(positions: Column, least: int, accept=None) -> Column:
    """Those of the ascending ``positions`` that stand in runs of ``least`` or
    more consecutive ones; ``accept`` may turn down a run by its positions."""
    ends = F.filter(F.sequence(F.lit(1), F.size(positions)), lambda k: (k == F.size(positions)) | (F.get(positions, k) != F.get(positions, k - 1) + 1))
    runs = F.transform(
        ends,
        lambda end, k: F.slice(positions, F.when(k == 0, 1).otherwise(F.get(ends, k - 1) + 1), end - F.when(k == 0, 0).otherwise(F.get(ends, k - 1))),
    )
    runs = F.filter(runs, lambda run: (F.size(run) >= least) & (F.lit(True) if accept is None else accept(run)))
    return F.when(F.size(positions) > 0, F.flatten(runs)).otherwise(positions)


def find_leaked_items(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Which documents hold which items of ``benchmark`` (``item_id``, ``text``).

    Returns one row per pair found: ``doc_id``, ``item_id``, ``share`` (of the
    item's template words that stand in the document, at least
    ``least_share``) and ``reworded`` (whether any number or name differs).
    The words of an item may stand in several parts, with other words between
    them: each part that has a run of 8 words in common with the document,
    in any case, or of 8 template words, at least half of them plain words,
    counts with all its runs of 4 words or more. Items without such a part are
    never found. Null and empty texts hold nothing. Rows that share an id count
    as one document.
    """
    items = benchmark.select("item_id", bare_words(F.col("text")).alias("item_words"))
    items = items.select("item_id", template(F.col("item_words")).alias("item"), _lower(F.col("item_words")).alias("item_words"))
    item_windows = items.select("item_id", F.explode(F.array("item", "item_words")).alias("words")).withColumn("hashed", _hashed(F.col("words")))
    item_windows = item_windows.select("item_id", "words", F.explode(_windows(F.col("hashed"))).alias("w"))
    plain = F.size(F.filter(F.slice("words", F.col("w.at") + 1, F.lit(WINDOW)), lambda w: ~w.isin("#", "@", "~", "")))
    item_windows = item_windows.where(plain >= WINDOW // 2)
    item_windows = broadcast_if_small(item_windows.select("item_id", F.col("w.at").alias("item_at"), "w.window").distinct())
    doc_words = documents.select("doc_id", bare_words(F.col("text")).alias("words"))
    hashed = F.array(_hashed(template(F.col("words"))), _hashed(_lower(F.col("words"))))
    doc_windows = doc_words.select("doc_id", F.explode(hashed).alias("hashed")).select("doc_id", F.explode(_windows(F.col("hashed"))).alias("w"))
    places = (
        doc_windows.select("doc_id", F.col("w.at").alias("doc_at"), "w.window")
        .join(item_windows, "window")
        .select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    laid_over = (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(places), "doc_id")
        .withColumn("doc_words", bare_words(F.col("text")))
        .join(broadcast_if_small(items), "item_id")
        .withColumn("skipped", F.greatest(F.lit(0), -F.col("shift")))
        .withColumn("doc_words", F.slice("doc_words", F.col("shift") + F.col("skipped") + 1, F.size("item") - F.col("skipped")))
        .withColumn("doc", template(F.col("doc_words")))
        .withColumn("doc_words", _lower(F.col("doc_words")))
        .withColumn("under", F.slice("item", F.col("skipped") + 1, F.size("doc")))
        .withColumn("item_words", F.slice("item_words", F.col("skipped") + 1, F.size("doc")))
    )

    def consistent(positions: Column) -> Column:
        """Each value of the item stands for one value of the document."""
        slots = F.filter(positions, lambda i: F.get("under", i).isin("#", "@"))
        values = F.array_distinct(F.transform(slots, lambda i: F.struct(F.get("item_words", i).alias("item"), F.get("doc_words", i).alias("doc"))))
        return F.size(values) == F.size(F.array_distinct(F.transform(values, lambda x: x["item"])))

    def equal_words(i: Column) -> Column:
        return F.get("item_words", i) == F.get("doc_words", i)

    same = F.filter(F.sequence(F.lit(0), F.size("doc") - 1), lambda i: (F.get("under", i) == F.get("doc", i)) | equal_words(i))
    verbatim = F.filter("same", equal_words)
    # One place may hold enough by itself; otherwise only runs count, as single
    # words also agree by chance.
    held = F.when((F.size("same") >= least_share * F.size("item")) & consistent(F.col("same")), F.col("same")).otherwise(
        F.array_union(_in_runs(F.col("same"), WINDOW // 2, consistent), _in_runs(F.col("verbatim"), WINDOW))
    )
    unchanged = F.filter("held", lambda i: ~F.get("under", i).isin("#", "@") | equal_words(i))

    def in_item(positions: Column) -> Column:
        return F.transform(positions, lambda i: i + F.col("skipped"))

    return (
        laid_over.withColumn("same", same)
        .withColumn("verbatim", verbatim)
        .withColumn("held", held)
        .select("doc_id", "item_id", F.size("item").alias("words"), in_item(F.col("held")).alias("held"), in_item(unchanged).alias("unchanged"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("words").alias("words"),
            *[F.size(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("held", "unchanged")],
        )
        .where(F.col("held") >= least_share * F.col("words"))
        .select("doc_id", "item_id", (F.col("held") / F.col("words")).alias("share"), (F.col("unchanged") < F.col("held")).alias("reworded"))
    )


def leaked_benchmark_items(spark, data_dir: str) -> DataFrame:
    """The items of ``benchmark`` that rows of ``documents`` hold."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaked_items(documents, benchmark)
