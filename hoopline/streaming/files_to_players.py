"""From arriving landing files to the current player table in one stream.

Each micro-batch loads its new files as the ingest stream does. Before the
batch is committed, its rows are staged and reduced to the newest version per
key, which is stored beside them under the same name; so a file's rows and its
effect on the players become visible together, and once. The newest version
over all batches is the newest of the batches' own, whatever their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.layout import STAGED_COLUMNS
from hoopline.operators.merge import KEY, accepted_rows, is_accepted, version_summary
from hoopline.operators.staging import staged_players
from hoopline.streaming.batch_log import BatchLog
from hoopline.streaming.ingest_stream import StreamLoadTable, start_ingest_stream


def newest_versions(batches: DataFrame) -> DataFrame:
    """The newest version per key over the versions of several batches."""
    newest = F.max(F.struct("_hi", "_stamp")).alias("_s")
    return batches.groupBy(KEY).agg(newest, F.min("_lo").alias("_lo")).select(KEY, "_s._hi", "_lo", "_s._stamp")


class StreamPlayerTable(StreamLoadTable):
    """The ingest stream's tables, and each batch's newest player versions."""

    def __init__(self, root: str):
        super().__init__(root)
        self.players_root = f"{self.root}/players"
        self.players_log = BatchLog(self.players_root, self.ledger_root, newest_versions)

    def add_players(self, rows: DataFrame, name: str) -> None:
        """Store the newest versions among one batch's raw ``rows``."""
        version_summary(staged_players(rows, at=None)).write.mode("errorifexists").parquet(f"{self.players_root}/{name}")

    def versions(self, spark: SparkSession) -> DataFrame | None:
        """The newest version per key over all committed batches."""
        batches = self.players_log.read(spark)
        return None if batches is None else newest_versions(batches)

    def merge_logs(self, spark: SparkSession, batch_id: int) -> None:
        super().merge_logs(spark, batch_id)
        self.players_log.merge_through(spark, batch_id)

    def current(self, spark: SparkSession, start: DataFrame) -> DataFrame:
        """``start`` with the row of every accepted key replaced or added."""
        versions = self.versions(spark)
        if versions is None:
            return start.select(*STAGED_COLUMNS)
        accepted = accepted_rows(versions, STAGED_COLUMNS)
        return start.join(accepted.select(KEY), KEY, "left_anti").select(*STAGED_COLUMNS).unionByName(accepted)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """The staged rows of all keys whose newest rows differ."""
        staged, versions = staged_players(self.raw(spark), at=None), self.versions(spark)
        if versions is None:
            return staged
        return staged.join(versions.where(~is_accepted()).select(KEY), KEY, "left_semi").select(*STAGED_COLUMNS)


def start_player_stream(files: DataFrame, table: StreamPlayerTable, prior_ledger: DataFrame, available_now: bool = True):
    """Start loading a stream of landing files into ``table`` and its players."""
    return start_ingest_stream(files, table, prior_ledger, available_now, before_commit=table.add_players)
