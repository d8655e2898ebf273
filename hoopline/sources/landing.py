"""Landing files: headered CSV, one per team-season.

Reading. Only the split of a file's text into records and fields runs in
Python (the standard ``csv`` module, inside an Arrow UDF);
header checks, field-count and type checks and the typed parse of every
field are built-in Spark expressions over the resulting
``array<array<string>>``. Validation works per file, without a shuffle, and
is the same in batch and streaming jobs.

Writing. Rows become CSV lines with ``to_csv``; each team-season's lines,
sorted, are streamed by one task into a file that is named
``{root}/{team}/{year}.csv`` when the whole write is done (see
:mod:`hoopline.sources.named_files`); a rerun replaces the file.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopline.functions.columns import parse_utc_timestamp, utc_text
from hoopline.functions.layout import FILE_HEADER, PLAYER_COLUMNS, RAW_COLUMNS, raw_schema
from hoopline.functions.text_pieces import text_pieces
from hoopline.sources.named_files import NamedTextFiles
from hoopline.sources.storage import full_address, in_fewer_tasks, spread_for_python

csv.field_size_limit(sys.maxsize)

DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
INTEGER = r"^[+-]?\d+\z"
# A carriage return that ends no line.
_LONE_RETURN = re.compile("\r(?!\n)")


def split_csv(text: str | None) -> list[list[str]] | None:
    """Records of a CSV text: comma separated, '"' quoted with doubled quotes
    inside, LF or CRLF line ends; empty lines are not records."""
    if text is None:
        return None
    if not _LONE_RETURN.search(text):
        return [record for record in csv.reader(io.StringIO(text, newline=""), strict=False) if record]
    # The csv module ends records at any carriage return: hide those that are
    # text behind a character that the file does not use.
    mark = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text)
    return [[field.replace(mark, "\r") for field in record] for record in split_csv(_LONE_RETURN.sub(mark, text))]


def _csv_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in text_pieces(batches):
        yield pa.array(map(split_csv, texts), pa.list_(pa.list_(pa.string())))


# Records and fields of each CSV text. Declared non-deterministic so the
# optimizer never copies the call into a pushed-down filter.
csv_records = F.arrow_udf(_csv_records, T.ArrayType(T.ArrayType(T.StringType()))).asNondeterministic()


def field_ok(field: Column, typ: str) -> Column:
    """Whether a field that is not empty parses as its column's type."""
    if typ == "double":
        return field.rlike(DECIMAL) & field.try_cast("double").isNotNull()
    if typ == "bigint":
        return field.rlike(INTEGER) & field.try_cast("long").isNotNull()
    if typ == "timestamp":
        return parse_utc_timestamp(field).isNotNull()
    return F.lit(True)


def record_ok(record: Column) -> Column:
    """33 fields, each empty or parseable as its raw column's type."""
    ok = F.size(record) == F.lit(len(PLAYER_COLUMNS))
    for i, (_, _, typ, _) in enumerate(PLAYER_COLUMNS):
        if typ == "string":
            continue
        field = F.get(record, i)
        ok = ok & ((field == F.lit("")) | field_ok(field, typ))
    return ok


def typed_field(field: Column, typ: str) -> Column:
    """Parse one field: empty is NULL, text kept exactly, numbers as typed."""
    if typ == "string":
        value = field
    elif typ == "timestamp":
        value = parse_utc_timestamp(field)
    elif typ == "bigint":
        value = field.try_cast("long")
    else:
        value = field.try_cast("double")
    return F.when(field != F.lit(""), value)


def validate_files(files: DataFrame) -> DataFrame:
    """Tokenize and check each file; keeps every input column.

    Adds ``header_ok``, ``data_rows``, ``bad_rows`` (NULL unless the header
    is right), ``valid`` and ``_records`` (the data records).
    """
    expected = F.array(*[F.lit(h) for h in FILE_HEADER])
    source = files if files.isStreaming else spread_for_python(files)
    tokens = source.withColumn("_tokens", csv_records(F.col("content")))
    n = F.coalesce(F.size("_tokens"), F.lit(0))
    header_ok = F.coalesce((n > 0) & (F.get(F.col("_tokens"), 0) == expected), F.lit(False))
    records = F.when(n > 1, F.slice("_tokens", 2, n)).otherwise(F.array().cast("array<array<string>>"))
    checked = (
        tokens.withColumn("header_ok", header_ok)
        .withColumn("_records", records)
        .withColumn("data_rows", F.greatest(n - 1, F.lit(0)).cast("long"))
    )
    bad = F.size(F.filter("_records", lambda r: ~record_ok(r)))
    return (
        checked.withColumn("bad_rows", F.when(F.col("header_ok"), bad.cast("long")))
        .withColumn("valid", F.col("header_ok") & (F.col("bad_rows") == 0))
        .drop("_tokens")
    )


def landing_file_validation(files: DataFrame) -> DataFrame:
    """One row per landed file: header check, record and bad-record counts."""
    return validate_files(files).select("blob_name", "header_ok", "data_rows", "bad_rows", "valid")


def file_rows(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed raw rows of the valid files of ``validate_files`` output.

    ``keep`` names input columns to carry along (e.g. ``blob_name``).
    """
    keep = keep or []
    exploded = checked.where(F.col("valid")).select(
        *keep, F.posexplode("_records").alias("_record_no", "_r")
    )
    typed = [
        typed_field(F.get(F.col("_r"), i), typ).cast(raw_schema()[name].dataType).alias(name)
        for i, (name, _, typ, _) in enumerate(PLAYER_COLUMNS)
    ]
    return exploded.select(*keep, "_record_no", *typed)


def landed_rows(files: DataFrame) -> DataFrame:
    """Raw rows of every valid file, in the 33 raw columns; repeats kept."""
    return file_rows(validate_files(files)).select(*RAW_COLUMNS)


def read_landing_csv(spark, paths, infer_types: bool = False) -> DataFrame:
    """Spark's own CSV scan of landing files known to be well formed.

    Reads the header row of each file, keeps text exactly (no whitespace
    trimming), reads doubled quotes inside quoted fields, and fails on a
    malformed record or a header that does not match. Without
    ``infer_types`` the raw layout is applied; with it, Spark infers types.
    Use ``validate_files`` first when files may be damaged.
    """
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("timeZone", "UTC")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
    )
    if infer_types:
        return reader.option("inferSchema", "true").csv(paths)
    by_header = raw_schema()
    header_schema = T.StructType(
        [T.StructField(h, by_header[raw].dataType, True) for raw, h in zip(RAW_COLUMNS, FILE_HEADER)]
    )
    return reader.schema(header_schema).csv(paths).toDF(*RAW_COLUMNS)


def landing_name(spark, root: str, prefix: str = "landing") -> Column:
    """The name of a file read from ``root``: ``prefix`` and the whole path
    below ``root``, so ``{root}/NYK/2024.csv`` is ``landing/NYK/2024.csv``."""
    root_path = unquote(urlparse(full_address(spark, root)).path).rstrip("/") + "/"
    file_path = F.url_decode(F.col("_metadata.file_path"))
    relative = F.substring(file_path, F.instr(file_path, root_path) + len(root_path), 1 << 30)
    return F.concat(F.lit(prefix.rstrip("/") + "/"), relative)


def list_landing_files(spark, root: str, prefix: str = "landing") -> DataFrame:
    """The landing area as a table: blob_name, landed_at, size_bytes, content.

    Every file at any depth under ``root`` is read whole (zero-byte files are
    not listed), and named as :func:`landing_name` says.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            landing_name(spark, root, prefix).alias("blob_name"),
            F.col("modificationTime").alias("landed_at"),
            F.col("length").alias("size_bytes"),
            F.col("content").cast("string").alias("content"),
        )
    )
    return in_fewer_tasks(files)


def _field_text(name: str, typ: str) -> Column:
    c = F.col(name)
    if typ == "timestamp":
        return utc_text(c)
    return c.cast("string")


def csv_lines(rows: DataFrame) -> DataFrame:
    """Add ``_line``: the row as one CSV record in landing-file field order."""
    fields = F.struct(*[_field_text(n, t).alias(n) for n, _, t, _ in PLAYER_COLUMNS])
    options = {
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return rows.withColumn("_line", F.to_csv(fields, options))


def write_landing_files(rows: DataFrame, root: str, order_col: str, prefix: str = "landing") -> DataFrame:
    """Write one CSV per team-season under ``root`` and return what was written.

    Returns ``blob_name`` as ``{prefix}/{team}/{year}.csv``, ``team_initials``,
    ``year``, data ``rows`` and ``size_bytes`` per file. Rows are shuffled by
    team-season and sorted by ``order_col`` within it, then each group's lines
    are streamed into its file, so no group is ever held in memory whole.
    Team-seasons without rows get no file; a rerun with the same rows rewrites
    identical files, and a write that fails leaves the files as they were.
    """
    spark = rows.sparkSession
    spark.dataSource.register(NamedTextFiles)
    address = full_address(spark, root)
    manifest = f"{address}/_written/{uuid.uuid4().hex}.json"
    lined = csv_lines(rows).select("team_initials", "year", order_col, "_line")
    ordered = lined.repartition("team_initials", "year").sortWithinPartitions("team_initials", "year", order_col, "_line")
    file = F.concat("team_initials", F.lit("/"), "year", F.lit(".csv"))
    writer = ordered.select(file.alias("file"), F.col("_line").alias("line")).write.format("named_text").mode("append")
    writer.option("header", ",".join(FILE_HEADER)).option("manifest", manifest).save(address)
    written = spark.read.schema("file string, rows long, size_bytes long").json(manifest)
    cell = F.split(F.regexp_replace("file", r"\.csv\z", ""), "/(?=[^/]*$)")
    return written.select(
        F.concat(F.lit(f"{prefix}/"), "file").alias("blob_name"), cell[0].alias("team_initials"), cell[1].cast("long").alias("year"), "rows", "size_bytes"
    )
