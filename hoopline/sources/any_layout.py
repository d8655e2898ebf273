"""Landed files of any layout, read by column name.

Sites add, drop and reorder columns. These readers find the raw table's
columns by their header and keep whatever else a file holds in ``extra``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopline.functions.layout import FILE_HEADER, PLAYER_COLUMNS, raw_schema
from hoopline.sources.landing import csv_records, field_ok, typed_field
from hoopline.sources.storage import spread_for_python

#: A file without these cannot be placed.
REQUIRED = ["year", "team_initials", "_load_timestamp"]
EXTRA_TYPE = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))


def any_layout_schema() -> T.StructType:
    """The raw table's columns and ``extra``."""
    return raw_schema().add("extra", EXTRA_TYPE)


def check_any_layout(files: DataFrame) -> DataFrame:
    """Check each file by the names in its header.

    Adds ``header_ok`` (no name twice, and all of ``REQUIRED``), ``data_rows``,
    ``bad_rows`` (records with more or fewer fields than the header, or with a
    field that its known column cannot hold; NULL unless the header is right),
    ``valid``, and the header and records for :func:`rows_of_any_layout`.
    """
    tokens = spread_for_python(files).withColumn("_tokens", csv_records(F.col("content")))
    n = F.coalesce(F.size("_tokens"), F.lit(0))
    header = F.coalesce(F.get("_tokens", F.lit(0)), F.array().cast("array<string>"))
    split = tokens.select(
        *files.columns,
        header.alias("_header"),
        F.when(n > 1, F.slice("_tokens", 2, n)).otherwise(F.array().cast("array<array<string>>")).alias("_records"),
    ).withColumn("_at", F.array(*[F.array_position("_header", h).cast("int") - 1 for h in FILE_HEADER]))
    header_ok = F.size(F.array_distinct("_header")) == F.size("_header")
    for name in REQUIRED:
        header_ok = header_ok & F.array_contains("_header", name)
    bad = F.size(F.filter("_records", lambda r: ~_record_ok(r)))
    return (
        split.withColumn("header_ok", header_ok)
        .withColumn("data_rows", F.size("_records").cast("long"))
        .withColumn("bad_rows", F.when(F.col("header_ok"), bad.cast("long")))
        .withColumn("valid", F.coalesce(F.col("bad_rows") == 0, F.lit(False)))
    )


def _field(record: Column, i: int) -> Column:
    """The field of the raw table's column ``i``; NULL if the file lacks it."""
    return F.get(record, F.col("_at")[i])


def _record_ok(record: Column) -> Column:
    ok = F.size(record) == F.size("_header")
    for i, (_, _, typ, _) in enumerate(PLAYER_COLUMNS):
        if typ != "string":
            field = _field(record, i)
            ok = ok & (field.isNull() | (field == F.lit("")) | field_ok(field, typ))
    return ok


def rows_of_any_layout(checked: DataFrame) -> DataFrame:
    """The records of the valid files of :func:`check_any_layout`: the raw
    columns (NULL where a file lacks one) and ``extra``, the other fields in
    file order with empty values as NULL."""
    each = checked.where("valid").select("_header", "_at", F.explode("_records").alias("_r"))
    typed = [typed_field(_field(F.col("_r"), i), typ).alias(name) for i, (name, _, typ, _) in enumerate(PLAYER_COLUMNS)]
    pairs = F.zip_with("_header", "_r", lambda name, value: F.struct(name.alias("name"), F.nullif(value, F.lit("")).alias("value")))
    known = F.array(*map(F.lit, FILE_HEADER))
    return each.select(*typed, F.filter(pairs, lambda p: ~F.array_contains(known, p["name"])).cast(EXTRA_TYPE).alias("extra"))
