"""Tables kept in parts by key, so that an update rewrites few of them.

A row's part follows from a hash of its key. A version folder (see
:mod:`hoopline.sources.storage`) holds the parts that one write changed; a
part's rows are those of the newest committed version that has it. So an
update is visible whole or not at all, and one that stopped halfway can be run
again. Now and then, and whenever the table is rebuilt, a version holds all
parts; older ones are then not looked at any more.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopline.sources.storage import committed_versions, list_children, write_version

_FOLDER = re.compile(r"part_of_(\d+)=(\d+)")
_ALL = "all-"
#: Versions that may hold current parts; the next write then holds them all.
MOST_VERSIONS = 30


def part_of(key: str | Column, parts: int) -> Column:
    """Which of ``parts`` parts a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def part_folders(spark: SparkSession, root: str) -> tuple[int | None, dict[int, str], int]:
    """How many parts the table at ``root`` has (``None`` if there is no
    table), the folder of each part with rows, and the versions looked at."""
    parts, folders, versions = None, {}, committed_versions(spark, root)
    for seen, (_, version) in enumerate(reversed(versions), 1):
        for child in list_children(spark, f"{root}/{version}"):
            if found := _FOLDER.fullmatch(child):
                parts = int(found[1])
                folders.setdefault(int(found[2]), f"{root}/{version}/{child}")
        if version.partition("-")[2].startswith(_ALL):
            return parts or 1, folders, seen
    return parts, folders, len(versions)


def read_parts(spark: SparkSession, root: str, schema: T.StructType, only: list[int] | None = None) -> DataFrame | None:
    """The table at ``root``, or ``only`` some of its parts; ``None`` without a table."""
    parts, folders, _ = part_folders(spark, root)
    if parts is None:
        return None
    paths = [path for part, path in sorted(folders.items()) if only is None or part in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_parts(rows: DataFrame, root: str, key: str, parts: int, whole: bool) -> str:
    """Write parts of the table anew: ``rows`` are all rows of each part that
    they fall into, and with ``whole`` all rows of the table."""
    column = f"part_of_{parts}"
    placed = rows.withColumn(column, part_of(key, parts)).repartitionById(parts, F.col(column))
    return write_version(placed, root, partition_by=[column], tag=_ALL if whole else "")
