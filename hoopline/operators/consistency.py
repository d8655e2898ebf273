"""Do two sources hold the same rows for a team-season?

Set equality is decided per group from a fingerprint of the group's
distinct rows: their count and the XOR of two independent 64-bit hashes of
each row (rendered as JSON with field names, so NULLs and positions count).
XOR is order-free and the rows are distinct, so equal sets give equal
fingerprints; unequal sets collide only with probability about 2^-128.
Fingerprints are small per-group aggregates, so comparing a file or page
with every load of its team-season never joins row sets, and each input is
read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.layout import PLAYER_COLUMNS, RAW_TYPES, STAT_COLUMNS
from hoopline.sources.landing import typed_field

_FP = ["_n", "_h1", "_h2"]


def _normal(c: Column, name: str) -> Column:
    # -0.0 and 0.0 are equal values; make them render alike.
    return (c + F.lit(0.0)).alias(name) if RAW_TYPES.get(name) == "double" else c.alias(name)


def _hashes(row: Column) -> tuple[Column, Column]:
    return _text_hashes(F.to_json(row))


def _text_hashes(text: Column) -> tuple[Column, Column]:
    return F.xxhash64(text), F.xxhash64(F.lit("fingerprint-2"), text)


def set_summary(rows: DataFrame, group_cols: list[str], value_cols: list[str] = STAT_COLUMNS) -> DataFrame:
    """Per group: ``_rows`` (all rows), ``_n`` distinct rows, ``_h1``/``_h2``.

    Two aggregations: by group and full row (which collapses repeats
    map-side), then by group.
    """
    normal = rows.select(*group_cols, *[_normal(F.col(c), c) for c in value_cols])
    distinct = normal.groupBy(*group_cols, *value_cols).agg(F.count(F.lit(1)).alias("_m"))
    h1, h2 = _hashes(F.struct(*[F.col(c) for c in value_cols]))
    return distinct.groupBy(*group_cols).agg(
        F.sum("_m").alias("_rows"),
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(h1).alias("_h1"),
        F.bit_xor(h2).alias("_h2"),
    )


def page_raw_consistency(page_rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Per team-season with page rows: counts, and whether some load matches.

    Page and load fingerprints are unioned and grouped by (team-season,
    fingerprint): a group holding both sides is a matching load.
    """
    keys = ["team_initials", "year"]
    pages = set_summary(page_rows, keys).select(
        *keys, *_FP, F.col("_rows").alias("_page_rows"), F.lit(0).cast("long").alias("_raw_rows"),
        F.lit(True).alias("_page"),
    )
    loads = set_summary(raw, keys + ["_load_timestamp"]).select(
        *keys, *_FP, F.lit(0).cast("long").alias("_page_rows"), F.col("_rows").alias("_raw_rows"),
        F.lit(False).alias("_page"),
    )
    by_print = pages.unionByName(loads).groupBy(*keys, *_FP).agg(
        F.sum("_page_rows").alias("_page_rows"),
        F.sum("_raw_rows").alias("_raw_rows"),
        (F.max(F.col("_page").cast("int")) + F.max((~F.col("_page")).cast("int")) == 2).alias("_both"),
    )
    per_pair = by_print.groupBy(*keys).agg(
        F.sum("_page_rows").alias("page_rows"),
        F.sum("_raw_rows").alias("raw_rows"),
        F.max("_both").alias("_same"),
    )
    return per_pair.where(F.col("page_rows") > 0).select(
        *keys,
        F.col("page_rows").cast("long"),
        F.col("raw_rows").cast("long"),
        ((F.col("raw_rows") > 0) & F.col("_same")).alias("same"),
    )


def file_fingerprints(checked: DataFrame) -> DataFrame:
    """Per checked file, straight from its records (no explode, no shuffle):
    ``blob_name``, first record's ``team_initials`` and ``year``, ``file_rows``
    and the fingerprint of its distinct records over the 30 stat columns."""
    stats = PLAYER_COLUMNS[:30]

    def typed_row(r: Column) -> Column:
        return F.struct(*[_normal(typed_field(F.get(r, i), t).cast(t), n) for i, (n, _, t, _) in enumerate(stats)])

    # Repeats are found among texts, which Spark hashes; structs it would
    # compare pair by pair.
    rows = F.array_distinct(F.transform("_records", lambda r: F.to_json(typed_row(r))))
    first = F.get(F.col("_records"), 0)
    team_at, year_at = 31, 30

    def xor_of(hash_index: int) -> Column:
        hashed = F.transform(rows, lambda x: _text_hashes(x)[hash_index])
        return F.aggregate(hashed, F.lit(0).cast("long"), lambda acc, h: acc.bitwiseXOR(h))

    n = F.size("_records")
    return checked.select(
        "blob_name",
        F.when(n > 0, typed_field(F.get(first, team_at), "string")).alias("team_initials"),
        F.when(n > 0, typed_field(F.get(first, year_at), "bigint")).alias("year"),
        n.cast("long").alias("file_rows"),
        F.size(rows).cast("long").alias("_n"),
        xor_of(0).alias("_h1"),
        xor_of(1).alias("_h2"),
    )


def relanded_changed_files(checked: DataFrame, raw: DataFrame) -> DataFrame:
    """Loaded files whose records no longer equal any load of their team-season.

    ``checked``: the valid, already-loaded files as ``validate_files`` returns
    them. Header-only files are never changed.
    """
    keys = ["team_initials", "year"]
    files = file_fingerprints(checked)
    loads = (
        set_summary(raw, keys + ["_load_timestamp"])
        .select(*keys, *_FP)
        .distinct()
        .withColumn("_match", F.lit(True))
    )
    joined = files.join(loads, keys + _FP, "left")
    changed = (F.col("file_rows") > 0) & F.col("_match").isNull()
    return joined.select("blob_name", *keys, "file_rows", changed.alias("changed"))
