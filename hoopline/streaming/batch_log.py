"""What the batches of a stream wrote, readable from few folders.

A stream writes a folder per micro-batch. After every ``EVERY`` batches these
are merged into one folder, after as many of those again, and so on; so readers
open a number of folders that grows with the logarithm of the batches. Merged
folders are additions: the batches' own stay, and a merge that stopped halfway
is passed over until the batch is replayed or the next wider merge covers it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hoopline.sources.storage import list_children, path_exists

#: Folders merged into one.
EVERY = 20
_BATCH = re.compile(r"b(\d{12})-.*")
_MERGED = re.compile(r"m(\d{12})-(\d{12})-.*")


@dataclass(frozen=True)
class BatchLog:
    """The batch folders under ``root``. A batch counts once the folder of the
    same name under ``committed`` has Spark's ``_SUCCESS`` marker. ``merge``
    reduces the rows of several batches to what readers need of them."""

    root: str
    committed: str
    merge: Callable[[DataFrame], DataFrame]
    every: int = EVERY

    @property
    def merged_root(self) -> str:
        return f"{self.root}_merged"

    def folders(self, spark: SparkSession, first: int = 0, last: int = 10**12) -> list[str]:
        """As few folders as hold all committed batches from ``first`` to ``last``."""
        ranges = []
        for child in list_children(spark, self.merged_root):
            if found := _MERGED.fullmatch(child):
                ranges.append((int(found[1]), -int(found[2]), child))
        chosen, covered, until = [], [], first - 1
        for start, end, child in sorted(ranges):  # the widest of a start comes first
            if start > until and -end <= last and path_exists(spark, f"{self.merged_root}/{child}/_SUCCESS"):
                chosen.append(f"{self.merged_root}/{child}")
                covered.append((start, -end))
                until = -end
        for child in sorted(list_children(spark, self.committed)):
            found = _BATCH.fullmatch(child)
            if not found or not first <= int(found[1]) <= last or any(a <= int(found[1]) <= b for a, b in covered):
                continue
            if path_exists(spark, f"{self.committed}/{child}/_SUCCESS"):
                chosen.append(f"{self.root}/{child}")
        return chosen

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame | None:
        """The rows of all committed batches, merged where they are; ``None``
        before the first."""
        folders = self.folders(spark)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(*folders) if folders else None

    def merge_through(self, spark: SparkSession, batch_id: int) -> None:
        """Merge the ranges that end with ``batch_id``, if any. A replay that
        finds a range merged leaves it."""
        width = self.every
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            folders = self.folders(spark, first, batch_id)
            if len(folders) > 1:
                name = f"m{first:012d}-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
                self.merge(spark.read.parquet(*folders)).write.parquet(f"{self.merged_root}/{name}")
            width *= self.every
