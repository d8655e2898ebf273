"""Keeping the current player table up to date as raw rows stream in.

Each arriving raw row is staged (its ``_transform_timestamp`` is the
micro-batch time) and folded into a per-key summary held in Spark's state
store: the newest version's largest and smallest row, as in the batch merge.
A key whose two summary rows are equal has one accepted version; otherwise
it is rejected. Because the summary of a union is the max/min of the
summaries, batch boundaries and arrival order do not change the result, and
a late row with an older ``_load_timestamp`` never replaces a newer one.

Every micro-batch writes the keys it changed to a change folder named after
the batch id (a replayed batch finds its committed folder and skips). The
current table is the starting table without accepted keys, plus each
accepted key's row from its latest change; rejected keys and their two
differing rows form the quarantine. Every ``compact_every`` batches the
latest state of every key is written as a snapshot version, and readers
take the newest snapshot plus only the change folders after it, so reading
cost does not grow with the number of batches. State and checkpoint live
with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.layout import STAGED_COLUMNS, staged_schema
from hoopline.operators.merge import KEY, accepted_rows, is_accepted, version_summary
from hoopline.operators.staging import staged_players
from hoopline.sources.storage import batch_folder, committed_batch_folders, committed_versions, write_version


class StreamUpsertTable:
    """The upsert stream's folders under ``root``: changes and checkpoint."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.changes_root = f"{self.root}/changes"
        self.snapshots_root = f"{self.root}/snapshots"
        self.checkpoint = f"{self.root}/_checkpoint"

    def _changes_since_snapshot(self, spark: SparkSession) -> tuple[str | None, list[str]]:
        snapshots = committed_versions(spark, self.snapshots_root)
        snapshot = f"{self.snapshots_root}/{snapshots[-1][1]}" if snapshots else None
        first_batch = snapshots[-1][0] if snapshots else 0
        folders = [
            f for f in committed_batch_folders(spark, self.changes_root) if _batch_of(f) >= first_batch
        ]
        return snapshot, folders

    def latest_states(self, spark: SparkSession) -> DataFrame | None:
        """Per key, its summary as of the latest batch that changed it."""
        snapshot, folders = self._changes_since_snapshot(spark)
        parts = [spark.read.parquet(*folders)] if folders else []
        if snapshot:
            parts.append(spark.read.parquet(snapshot))
        if not parts:
            return None
        changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        latest = F.max_by(F.struct("_hi", "_lo", "_stamp"), F.col("_batch"))
        return changes.groupBy(KEY).agg(latest.alias("_s")).select(KEY, "_s._hi", "_s._lo", "_s._stamp")

    def compact(self, spark: SparkSession, through_batch: int) -> None:
        """Write the latest state of every key, as of ``through_batch``, as a
        snapshot version (number ``through_batch + 1``); a replay that finds
        it already committed does nothing."""
        if any(v == through_batch + 1 for v, _ in committed_versions(spark, self.snapshots_root)):
            return
        states = self.latest_states(spark)
        if states is not None:
            write_version(states.withColumn("_batch", F.lit(through_batch).cast("long")), self.snapshots_root, through_batch + 1)

    def current(self, spark: SparkSession, start: DataFrame | None) -> DataFrame:
        """The current table: ``start`` without accepted keys, plus accepted rows."""
        states = self.latest_states(spark)
        if states is None:
            return start if start is not None else spark.createDataFrame([], staged_schema())
        accepted = accepted_rows(states, STAGED_COLUMNS)
        if start is None:
            return accepted
        kept = start.join(accepted.select(KEY), KEY, "left_anti").select(*STAGED_COLUMNS)
        return kept.unionByName(accepted)

    def quarantine(self, spark: SparkSession) -> DataFrame | None:
        """Rejected keys with their two differing newest rows."""
        states = self.latest_states(spark)
        if states is None:
            return None
        return states.where(~is_accepted()).select(KEY, F.col("_hi.r").alias("newest_max"), F.col("_lo.r").alias("newest_min"))


def _batch_of(folder: str) -> int:
    return int(folder.rsplit("/", 1)[1][1:13])


def _record_changes(table: StreamUpsertTable, compact_every: int):
    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        if not committed_batch_folders(spark, table.changes_root, batch_id):
            changed.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
                batch_folder(table.changes_root, batch_id)
            )
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact(spark, batch_id)

    return apply


def start_upsert_stream(raw: DataFrame, table: StreamUpsertTable, available_now: bool = True, compact_every: int = 20):
    """Start folding a stream of raw rows into the current-table summary.

    Every ``compact_every`` batches (0: never) the change log is compacted
    into a snapshot."""
    staged = staged_players(raw, at=None)
    summary = version_summary(staged)
    writer = (
        summary.writeStream.outputMode("update")
        .foreachBatch(_record_changes(table, compact_every))
        .option("checkpointLocation", table.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
