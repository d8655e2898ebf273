"""Summaries of the raw table's loads, each worked out once.

Some results are sums over all raw rows. For these a job keeps one small
summary per batch of a :class:`~hoopline.sources.ingest.LoadStore`, and a run
reads only the raw rows of batches that have none yet. Summaries lie beside the
generation they belong to, so a full refresh starts them anew. A summary counts
once Spark's ``_SUCCESS`` marker is in its folder; a run that stopped halfway
leaves a folder that readers ignore, and can be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.sources.ingest import LoadStore
from hoopline.sources.storage import list_children, path_exists


@dataclass
class BatchSummaries:
    """What ``summarise`` makes of each batch of ``store``, kept as ``name``."""

    store: LoadStore
    name: str
    summarise: Callable[[DataFrame], DataFrame]

    def _folders(self, spark: SparkSession) -> dict[str, str]:
        """The folder of every summarised batch of the live generation."""
        root = f"{self.store.live(spark)}/{self.name}"
        children = sorted(list_children(spark, root))
        return {c.rpartition(".")[0]: f"{root}/{c}" for c in children if path_exists(spark, f"{root}/{c}/_SUCCESS")}

    def refresh(self, spark: SparkSession) -> list[str]:
        """Summarise the batches that are not yet; returns their names."""
        root, known = f"{self.store.live(spark)}/{self.name}", self._folders(spark)
        new = [b for b in self.store.batch_names(spark) if b not in known]
        for batch in new:
            summary = self.summarise(self.store.batch(spark, batch)).withColumn("batch", F.lit(batch))
            summary.write.parquet(f"{root}/{batch}.{uuid.uuid4().hex[:8]}")
        return new

    def read(self, spark: SparkSession) -> DataFrame:
        """All summaries, with the name of each row's ``batch``."""
        folders = list(self._folders(spark).values())
        if not folders:
            raise ValueError("no load has been summarised yet")
        return spark.read.parquet(*folders)
