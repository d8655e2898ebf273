"""Team-season scoring leaders kept current while raw rows stream in.

The leader set merges: the leaders of a union of row sets are the leaders
of (old leaders + new rows). If a group's best points rise, the old
leaders drop out; if they tie, both stay; a group whose points are all NULL
keeps every row until a number arrives. So each micro-batch recomputes
leaders only from the previous leader table and the batch's staged rows,
never from the whole history, and writes the result as the version named
after its batch id. A replayed batch finds its committed version and skips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.operators.ranking import top_with_ties
from hoopline.operators.staging import staged_players
from hoopline.sources.storage import committed_versions, read_latest, write_version

LEADER_COLUMNS = ["player_id", "player_name", "season_year", "team_initials", "points"]
LEADER_SCHEMA = "player_id string, player_name string, season_year bigint, team_initials string, points bigint"


class StreamLeaderTable:
    """Versioned leader table and checkpoint under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.table_root = f"{self.root}/leaders"
        self.checkpoint = f"{self.root}/_checkpoint"

    def leaders(self, spark: SparkSession) -> DataFrame:
        """Current leaders, sorted as the batch report."""
        rows = read_latest(spark, self.table_root, spark.createDataFrame([], LEADER_SCHEMA).schema)
        return rows.select(
            "player_id", "player_name", F.col("season_year").alias("year"), "team_initials", "points"
        ).orderBy("year", "team_initials")


def merge_leaders(previous: DataFrame, staged_batch: DataFrame) -> DataFrame:
    """Leaders of (previous leaders + newly staged rows)."""
    rows = previous.select(*LEADER_COLUMNS).unionByName(staged_batch.select(*LEADER_COLUMNS))
    return top_with_ties(rows, ["team_initials", "season_year"], "points")


def _update(table: StreamLeaderTable):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = committed_versions(spark, table.table_root)
        if any(v == batch_id + 1 for v, _ in versions):
            return
        previous = [name for v, name in versions if v <= batch_id]
        if previous:
            old = spark.read.parquet(f"{table.table_root}/{previous[-1]}")
        else:
            old = spark.createDataFrame([], LEADER_SCHEMA)
        write_version(merge_leaders(old, staged_players(batch, at=None)), table.table_root, version=batch_id + 1)

    return apply


def start_leaders_stream(raw: DataFrame, table: StreamLeaderTable, available_now: bool = True):
    """Start keeping leaders current over a stream of raw rows."""
    writer = raw.writeStream.foreachBatch(_update(table)).option("checkpointLocation", table.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
