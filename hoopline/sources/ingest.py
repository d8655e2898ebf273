"""Loading landed files into the raw table, each file once.

The ledger records ``(blob_name, uploaded_at)`` per loaded file. New files
are the listing anti-joined with the ledger on the exact name, so a file
re-landed under a name already recorded is not loaded again until a full
refresh.

Exactly-once on replay. One ingest run writes its rows to a new batch
folder of the raw table, then its ledger rows to the same-named folder of
the ledger. A batch counts as loaded only once its ledger folder is
committed (Spark's ``_SUCCESS`` marker); readers of the raw table skip
uncommitted batches. A run stopped between the two writes therefore leaves
no visible rows, and the rerun loads those files again in a new batch.
Nothing is ever deleted or rewritten in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.columns import run_time
from hoopline.functions.layout import LEDGER_SCHEMA, RAW_COLUMNS, raw_schema
from hoopline.operators.joins import broadcast_if_small
from hoopline.sources.any_layout import check_any_layout, rows_of_any_layout
from hoopline.sources.landing import file_rows, validate_files
from hoopline.sources.storage import checkpointed, list_children, path_exists


def unloaded_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose name is not in the ledger (exact, case-sensitive).

    Names are compared on their own, so file contents stay where they are as
    long as the new names are few enough to broadcast.
    """
    names = files.select("blob_name").join(ledger.select("blob_name"), "blob_name", "left_anti").distinct()
    return files.join(broadcast_if_small(names), "blob_name", "left_semi")


def recorded_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose name is in the ledger; names are compared as above."""
    names = files.select("blob_name").join(ledger.select("blob_name"), "blob_name", "left_semi").distinct()
    return files.join(broadcast_if_small(names), "blob_name", "left_semi")


def new_file_report(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Validation of every file not yet in the ledger (see ``validate_files``)."""
    return validate_files(unloaded_files(files, ledger))


def ingest_new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw rows an ingest run appends: every record of each new valid file."""
    return file_rows(new_file_report(files, ledger)).select(*RAW_COLUMNS)


def load_counts(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file an ingest run loads: its number of data records."""
    report = new_file_report(files, ledger)
    return report.where(F.col("valid")).select("blob_name", F.col("data_rows").alias("rows_loaded"))


def full_refresh_rows(files: DataFrame) -> DataFrame:
    """Raw rows of every valid landed file, ignoring the ledger."""
    return file_rows(validate_files(files)).select(*RAW_COLUMNS)


def ledger_reconciliation(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each name in the listing or the ledger: new, loaded or expired."""
    recorded = ledger.groupBy("blob_name").agg(
        F.count(F.lit(1)).alias("ledger_entries"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )
    listed = files.select("blob_name", "landed_at", F.lit(True).alias("_listed"))
    both = listed.join(recorded, "blob_name", "full")
    status = (
        F.when(F.col("_listed") & F.col("ledger_entries").isNotNull(), F.lit("loaded"))
        .when(F.col("_listed"), F.lit("new"))
        .otherwise(F.lit("expired"))
    )
    return both.select(
        "blob_name",
        status.alias("status"),
        F.coalesce("ledger_entries", F.lit(0)).cast("long").alias("ledger_entries"),
        "first_uploaded_at",
        "last_uploaded_at",
        "landed_at",
    )


def load_lag(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Seconds from landing to first recorded load, for listed loaded files."""
    first = ledger.groupBy("blob_name").agg(F.min("uploaded_at").alias("first_uploaded_at"))
    lag = F.expr("(unix_micros(first_uploaded_at) - unix_micros(landed_at)) div 1000000")
    return files.join(first, "blob_name", "inner").select(
        "blob_name", "landed_at", "first_uploaded_at", lag.cast("long").alias("lag_seconds")
    )


# ---------------------------------------------------------------------------
# Writing runs
#
# Store layout, under one root:
#   g00000000/                    the first generation, on top of prior tables
#   g00000001-<tag>/              a generation started by a full refresh
#     raw/b<batch>-<tag>/         rows of one ingest batch
#     ledger/b<batch>-<tag>/      its ledger rows; _SUCCESS here commits both
#     rejected/b<batch>-<tag>/    invalid files of the batch, for review
# The live generation is the newest one with a committed batch (or the first).


#: Stands for the raw table that a store was laid over, among its batches.
PRIOR = "a-prior-table"


def batch_id(at: dt.datetime) -> str:
    """Batch name of a run: its UTC time to the microsecond."""
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return at.strftime("%Y%m%dT%H%M%S%f")


def _committed(spark: SparkSession, generation: str) -> list[str]:
    ledger = f"{generation}/ledger"
    return sorted(
        child
        for child in list_children(spark, ledger)
        if child.startswith("b") and path_exists(spark, f"{ledger}/{child}/_SUCCESS")
    )


def _read_dirs(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


@dataclass
class LoadStore:
    """A raw table and its ledger under ``root``, over optional prior tables."""

    root: str
    prior_raw: DataFrame | None = None
    prior_ledger: DataFrame | None = None

    def generations(self, spark: SparkSession) -> list[str]:
        names = sorted(c for c in list_children(spark, self.root) if c.startswith("g"))
        return [f"{self.root}/{n}" for n in names]

    def live(self, spark: SparkSession) -> str:
        first = f"{self.root}/g00000000"
        live = first
        for g in self.generations(spark):
            if g != first and _committed(spark, g):
                live = g
        return live

    def _read(self, spark: SparkSession, part: str, schema, prior: DataFrame | None) -> DataFrame:
        gen = self.live(spark)
        rows = _read_dirs(spark, [f"{gen}/{part}/{b}" for b in _committed(spark, gen)], schema)
        if gen.endswith("/g00000000") and prior is not None:
            held = [c for c in schema.fieldNames() if c in prior.columns]
            return prior.select(*held).unionByName(rows, allowMissingColumns=True)
        return rows

    def raw(self, spark: SparkSession, schema=None) -> DataFrame:
        """The raw table; ``schema`` may ask for columns that only some loads
        brought, which are NULL in the others."""
        return self._read(spark, "raw", schema or raw_schema(), self.prior_raw)

    def batch_names(self, spark: SparkSession) -> list[str]:
        """The batches that make up the raw table; ``PRIOR`` is the table that
        was there before."""
        gen = self.live(spark)
        prior = [PRIOR] if gen.endswith("/g00000000") and self.prior_raw is not None else []
        return prior + _committed(spark, gen)

    def batch(self, spark: SparkSession, batch: str, schema=None) -> DataFrame:
        """The raw rows that one batch of the live generation added."""
        if batch == PRIOR:
            return self.prior_raw
        return _read_dirs(spark, [f"{self.live(spark)}/raw/{batch}"], schema or raw_schema())

    def ledger(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "ledger", LEDGER_SCHEMA, self.prior_ledger)

    def record(self, spark: SparkSession, names: DataFrame, at: dt.datetime) -> None:
        """Enter ``blob_name`` of ``names`` in the ledger unless it is there."""
        new = checkpointed(names.select("blob_name").join(self.ledger(spark), "blob_name", "left_anti").distinct())
        if not new.isEmpty():
            name = f"b{batch_id(at)}-{uuid.uuid4().hex[:8]}"
            new.select("blob_name", run_time(at).alias("uploaded_at")).write.parquet(f"{self.live(spark)}/ledger/{name}")

    def next_generation(self, spark: SparkSession) -> str:
        """Folder for tables that replace the present ones once committed."""
        numbers = [int(g.rsplit("/", 1)[1][1:9]) for g in self.generations(spark)]
        return f"{self.root}/g{max(numbers + [0]) + 1:08d}-{uuid.uuid4().hex[:8]}"

    def replace(self, spark: SparkSession, raw: DataFrame, ledger: DataFrame, at: dt.datetime) -> None:
        """Replace both tables; readers see the old ones until both are written."""
        generation, name = self.next_generation(spark), f"b{batch_id(at)}-{uuid.uuid4().hex[:8]}"
        raw.write.mode("errorifexists").parquet(f"{generation}/raw/{name}")
        ledger.write.mode("errorifexists").parquet(f"{generation}/ledger/{name}")


@dataclass
class IngestOutcome:
    batch: str
    files_loaded: int
    rows_loaded: int
    invalid_files: int


def report_columns(report: DataFrame) -> DataFrame:
    # What a load needs of a validation report: the parsed records, not the text.
    return report.select("blob_name", "header_ok", "data_rows", "bad_rows", "valid", "_records")


def checked_new_files(spark: SparkSession, files: DataFrame, store: LoadStore) -> DataFrame:
    """The files that ``store`` has not recorded, checked once and kept."""
    return checkpointed(report_columns(new_file_report(files, store.ledger(spark))))


def load_checked_files(
    spark: SparkSession,
    report: DataFrame,
    generation: str,
    at: dt.datetime,
    stop_before_ledger: bool = False,
    rows: DataFrame | None = None,
) -> IngestOutcome:
    """Write the valid files of ``report`` as one batch of ``generation``.
    ``rows`` are their records, if not those of the standard layout."""
    name = f"b{batch_id(at)}-{uuid.uuid4().hex[:8]}"
    rows = file_rows(report).select(*RAW_COLUMNS) if rows is None else rows
    rows.write.mode("errorifexists").parquet(f"{generation}/raw/{name}")
    invalid = report.where(~F.col("valid")).select("blob_name", "header_ok", "data_rows", "bad_rows")
    invalid.write.mode("errorifexists").parquet(f"{generation}/rejected/{name}")
    if stop_before_ledger:
        return IngestOutcome(name, 0, 0, 0)
    loaded = report.where(F.col("valid")).select("blob_name", run_time(at).alias("uploaded_at"))
    loaded.write.mode("errorifexists").parquet(f"{generation}/ledger/{name}")
    stats = report.agg(
        F.count_if(F.col("valid")).alias("files"),
        F.sum(F.when(F.col("valid"), F.col("data_rows")).otherwise(0)).alias("rows"),
        F.count_if(~F.col("valid")).alias("invalid"),
    ).first()
    return IngestOutcome(name, int(stats["files"]), int(stats["rows"] or 0), int(stats["invalid"]))


def run_ingest(
    spark: SparkSession,
    files: DataFrame,
    store: LoadStore,
    at: dt.datetime,
    stop_before_ledger: bool = False,
) -> IngestOutcome:
    """Load new valid files into the raw table and record them in the ledger.

    Invalid new files are written to the batch's ``rejected`` folder and are
    neither loaded nor recorded. ``stop_before_ledger`` ends the run right
    after the data write, as a crash there would.
    """
    return load_checked_files(spark, checked_new_files(spark, files, store), store.live(spark), at, stop_before_ledger)


def run_any_layout_ingest(spark: SparkSession, files: DataFrame, store: LoadStore, at: dt.datetime) -> IngestOutcome:
    """Load new files by the names in their headers, as :func:`run_ingest`
    loads files of the standard layout. Other columns go to ``extra``."""
    report = checkpointed(check_any_layout(unloaded_files(files, store.ledger(spark))).drop("content"))
    return load_checked_files(spark, report, store.live(spark), at, rows=rows_of_any_layout(report))


def run_full_refresh(spark: SparkSession, files: DataFrame, store: LoadStore, at: dt.datetime) -> IngestOutcome:
    """Start a new generation holding every valid landed file, loaded once.

    Once its ledger batch commits, readers see only the new generation: the
    earlier raw rows and ledger are discarded from view (nothing is deleted).
    With no valid file both tables read as empty but typed.
    """
    report = checkpointed(report_columns(validate_files(files)))
    return load_checked_files(spark, report, store.next_generation(spark), at)


# The same results stated in DuckDB SQL, for tests.
LEDGER_RECONCILIATION_SQL = """
WITH r AS (
  SELECT blob_name, count(*) AS n, min(uploaded_at) AS f, max(uploaded_at) AS l
  FROM load_log GROUP BY blob_name
)
SELECT coalesce(f.blob_name, r.blob_name) AS blob_name,
       CASE WHEN f.blob_name IS NOT NULL AND r.blob_name IS NOT NULL THEN 'loaded'
            WHEN f.blob_name IS NOT NULL THEN 'new' ELSE 'expired' END AS status,
       coalesce(r.n, 0) AS ledger_entries, r.f AS first_uploaded_at, r.l AS last_uploaded_at,
       f.landed_at
FROM landed_files f FULL JOIN r ON f.blob_name = r.blob_name
"""

LOAD_LAG_SQL = """
SELECT f.blob_name, f.landed_at, m.first_uploaded_at,
       CAST(trunc((epoch_us(m.first_uploaded_at) - epoch_us(f.landed_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM landed_files f
JOIN (SELECT blob_name, min(uploaded_at) AS first_uploaded_at FROM load_log GROUP BY blob_name) m
  ON f.blob_name = m.blob_name
"""
