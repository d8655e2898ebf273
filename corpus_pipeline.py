"""From raw documents to a training mix, in five stages.

Each stage takes the rows its predecessor kept, is written as Parquet, and is
read again by the next one. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.decontamination import find_leaked_items
from hoopline.llm.language import UNDETERMINED, held_out, identify_language, train_language_model
from hoopline.llm.mixing import mix_sources
from hoopline.llm.near_dedup import near_duplicate_classes
from hoopline.llm.suffix_dedup import remove_repeated_bytes
from hoopline.operators.joins import broadcast_if_small
from hoopline.sources.storage import new_workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (no letters); label the others."""
    model = train_language_model(docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    found = docs.withColumn("lang", identify_language(F.col("text"), model)["lang"])
    return found.where(F.col("lang") != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    copies = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes or more that stand earlier too. Characters cut
    in half go with them."""
    cut = remove_repeated_bytes(docs, whole_characters=True)
    text = F.col("kept").cast("string")
    columns = {"text": text, "n_chars": F.length(text).cast("long"), "doc_id": F.col("doc_id")}
    return cut.select(*[columns.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(broadcast_if_small(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix takes, with how often it takes them."""
    mixed = mix_sources(docs).where("taken > 0")
    return mixed.select("document.*", (F.col("taken") / F.col("size")).cast("int").alias("copies"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("benchmark_leaks", drop_leaked_benchmarks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; their results stay in a new folder
    beside the session's checkpoints."""
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
