"""Continuous loading of landed files into the raw table, each file once.

Each micro-batch of arriving files goes through the same validation and
parse as the batch ingest. A batch writes its raw rows and then its ledger
rows to folders named after the batch id; the ledger folder's ``_SUCCESS``
marker commits both. A replayed batch (after a stop between the writes and
the stream's own commit) finds its committed ledger folder and does
nothing, and a batch that never committed is invisible to readers. Files
already in the given ledger, or loaded by an earlier batch of this stream,
are skipped, so a file rewritten under the same name is not loaded again.
The stream's checkpoint lives with the table it feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopline.functions.layout import LEDGER_SCHEMA, RAW_COLUMNS, raw_schema
from hoopline.sources.ingest import unloaded_files
from hoopline.sources.landing import file_rows, landing_name, validate_files
from hoopline.sources.storage import batch_name, committed_batch_folders, path_exists
from hoopline.streaming.batch_log import BatchLog

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("blob_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)


def landing_stream_from_files(spark: SparkSession, root: str, prefix: str = "landing") -> DataFrame:
    """A stream of landing files read whole as they appear under ``root``, at
    any depth, named as the batch listing names them.

    Spark's file source remembers every path it has seen, so a file rewritten
    under the same name is not read again.
    """
    stream = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return stream.select(
        landing_name(spark, root, prefix).alias("blob_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"),
    )


class StreamLoadTable:
    """Raw rows and ledger written by the ingest stream under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.raw_root = f"{self.root}/raw"
        self.ledger_root = f"{self.root}/ledger"
        self.rejected_root = f"{self.root}/rejected"
        self.checkpoint = f"{self.root}/_checkpoint"
        # Adaptive execution joins small partitions, so a merged ledger has few files.
        self.ledger_log = BatchLog(self.ledger_root, self.ledger_root, lambda names: names.repartition("blob_name"))

    def ledger(self, spark: SparkSession) -> DataFrame:
        ledger = self.ledger_log.read(spark, LEDGER_SCHEMA)
        return spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger

    def merge_logs(self, spark: SparkSession, batch_id: int) -> None:
        """Merge what earlier batches logged, if it is time after ``batch_id``."""
        self.ledger_log.merge_through(spark, batch_id)

    def raw(self, spark: SparkSession) -> DataFrame:
        names = [d.rsplit("/", 1)[1] for d in committed_batch_folders(spark, self.ledger_root)]
        dirs = [f"{self.raw_root}/{n}" for n in names if path_exists(spark, f"{self.raw_root}/{n}")]
        if not dirs:
            return spark.createDataFrame([], raw_schema())
        return spark.read.schema(raw_schema()).parquet(*dirs)


def first_valid(report: DataFrame) -> DataFrame:
    """One checked file per blob_name: the first landed version that is valid,
    or the first of all if none is. So it does not matter which versions
    arrive in one batch."""
    order = F.struct(~F.col("valid"), "landed_at", "size_bytes", F.xxhash64("content"))
    ranked = report.withColumn("_order", order)
    first = ranked.groupBy("blob_name").agg(F.min("_order").alias("_order"))
    return ranked.join(first, ["blob_name", "_order"], "left_semi").dropDuplicates(["blob_name"]).drop("_order")


def _load_batch(table: StreamLoadTable, prior_ledger: DataFrame, before_commit):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if committed_batch_folders(spark, table.ledger_root, batch_id):
            table.merge_logs(spark, batch_id)
            return
        seen = prior_ledger.select("blob_name").unionByName(table.ledger(spark).select("blob_name"))
        report = first_valid(validate_files(unloaded_files(batch, seen))).cache()
        name = batch_name(batch_id)
        file_rows(report).select(*RAW_COLUMNS).write.mode("errorifexists").parquet(f"{table.raw_root}/{name}")
        if before_commit is not None:
            before_commit(spark.read.schema(raw_schema()).parquet(f"{table.raw_root}/{name}"), name)
        report.where(~F.col("valid")).select("blob_name", "header_ok", "data_rows", "bad_rows").write.mode(
            "errorifexists"
        ).parquet(f"{table.rejected_root}/{name}")
        report.where(F.col("valid")).select(
            "blob_name", F.current_timestamp().alias("uploaded_at")
        ).write.mode("errorifexists").parquet(f"{table.ledger_root}/{name}")
        report.unpersist()
        table.merge_logs(spark, batch_id)

    return apply


def start_ingest_stream(
    files: DataFrame, table: StreamLoadTable, prior_ledger: DataFrame, available_now: bool = True, before_commit=None
):
    """Start loading a stream of landing files into ``table``.

    ``available_now`` processes every file present, then stops; otherwise the
    query keeps running and loads files as they land. ``before_commit`` is
    called with each batch's raw rows and folder name before they count as loaded.
    """
    writer = files.writeStream.foreachBatch(_load_batch(table, prior_ledger, before_commit)).option(
        "checkpointLocation", table.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
