"""Token totals by source, language and tokenizer, kept up to date by deltas.

A batch of changes holds removed and added versions of documents. Only their
tokens are counted, and the signed sums are appended as one small table per
batch; totals are the sums over all batches. A batch is committed once: a
replay finds its folder and adds nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.sources.storage import batch_folder, committed_batch_folders

KEYS = ["source", "lang", "tokenizer"]
#: How byte-level BPE vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def count_tokens(changes: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """``changes`` with ``tokenizer`` and ``tokens`` for each of ``tokenizers``.

    These map a version's name to a vocabulary file of lines with a token in
    base64 and its rank. The driver reads the files and ships them with the
    tasks. Null and empty texts have no tokens.
    """
    vocabularies = {}
    for name, path in tokenizers.items():
        with open(path, "rb") as file:
            vocabularies[name] = file.read()
    others = [c for c in changes.columns if c != "text"]
    schema = changes.select(*others).schema.add("tokenizer", "string").add("tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encodings = {}
        for name, lines in vocabularies.items():
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}
            encodings[name] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for name, encoding in encodings.items():
                tokens = [len(encoding.encode_ordinary(text)) if text else 0 for text in texts]
                columns = [batch.column(c) for c in others]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([name] * len(texts), pa.string()), pa.array(tokens, pa.int64())], names=[*others, "tokenizer", "tokens"])

    return changes.select(*others, "text").mapInArrow(count, schema)


def commit_batch(changes: DataFrame, batch_id: int, root: str, tokenizers: dict[str, str]) -> bool:
    """Add one batch of ``changes`` to the totals under ``root``.

    ``changes`` has ``source``, ``lang``, ``text`` and ``sign``: 1 for a text
    that is added, -1 for one that is removed; a revised text is both. Returns
    whether the batch was new. A batch that stopped halfway counts as new.
    """
    spark = changes.sparkSession
    if committed_batch_folders(spark, root, batch_id):
        return False
    counted = count_tokens(changes.select("source", "lang", F.col("sign").cast("long").alias("sign"), "text"), tokenizers)
    sums = counted.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    sums.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(batch_folder(root, batch_id))
    return True


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` and ``tokens`` by source, language and tokenizer over all
    committed batches. Keys whose documents are all removed are left out; null
    sources and languages are keys of their own. Raises if nothing is committed."""
    folders: dict[str, str] = {}
    for folder in committed_batch_folders(spark, root):
        folders.setdefault(folder.rpartition("/")[2].split("-")[0], folder)
    if not folders:
        raise ValueError(f"no batch is committed under {root}")
    return spark.read.parquet(*folders.values()).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")
