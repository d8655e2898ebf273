"""Base and staging layers: raw rows to keyed player-seasons.

``base_players`` stamps raw rows with the transform time. ``stage_players``
renames the 33 raw columns, drops team-totals and nameless rows, rounds the
rank, derives the load date and keys each row with an MD5 of name, season and
team. Every step is a projection or filter, so the whole chain is one
whole-stage-codegen span over a pruned Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import round_to_long, run_time, surrogate_key, utc_date
from hoopline.functions.layout import PLAYER_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS, raw_schema
from hoopline.sources.storage import latest_version_path, write_version

# The summary row a team's stats table ends with.
TOTALS_LABEL = "Team Totals"

# The team whose players the team reports follow by default.
FOCUS_TEAM = "NYK"


def base_players(raw: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Raw rows, unchanged and repeats kept, plus ``_transform_timestamp``."""
    return raw.select(*[F.col(c) for c in RAW_COLUMNS], run_time(at).alias("_transform_timestamp"))


def drop_summary_rows(df: DataFrame, column: str, label: str = TOTALS_LABEL) -> DataFrame:
    """Keep rows whose ``column`` differs from ``label``; NULLs go too."""
    return df.where(F.col(column) != F.lit(label))


def stage_players(base: DataFrame) -> DataFrame:
    """Rename, round, date and key base rows; drop totals and NULL names."""
    renamed = []
    for raw, staged, _, _ in PLAYER_COLUMNS:
        c = round_to_long(raw) if raw == "rk" else F.col(raw)
        renamed.append(c.alias(staged))
    kept = drop_summary_rows(base, "player")
    return kept.select(
        *renamed,
        utc_date("_load_timestamp").alias("_load_date"),
        F.col("_transform_timestamp"),
        surrogate_key("player", "year", "team_initials").alias("player_id"),
    ).select(*STAGED_COLUMNS)


def staged_players(raw: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Raw rows to staged player-seasons at run time ``at``."""
    return stage_players(base_players(raw, at))


def team_players(staged: DataFrame, team: str = FOCUS_TEAM) -> DataFrame:
    """One team's staged rows, matched exactly (case matters)."""
    return staged.where(F.col("team_initials") == F.lit(team))


def clustered(df: DataFrame, *cols: str) -> DataFrame:
    """Co-locate and sort rows by ``cols`` before a write.

    Range partitioning on the full key list spreads one large team across
    several files by season instead of putting it in one task, and sorting
    within files gives Parquet min/max statistics that skip data on reads.
    """
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def write_base(base: DataFrame, root: str, observe=None) -> str:
    """Write a new version of the base table and return its path.

    Partitioned by the UTC day of ``_transform_timestamp`` and clustered by
    team (then season); the new version replaces the previous one for readers.
    ``observe`` (a function of a DataFrame) is applied after clustering, so
    metrics it gathers see each row once, not also the range sampler's pass.
    """
    dated = base.withColumn("_transform_date", utc_date("_transform_timestamp"))
    rows = clustered(dated, "_transform_date", "team_initials", "year")
    return write_version(observe(rows) if observe else rows, root, partition_by=["_transform_date"])


def read_base(spark, root: str) -> DataFrame:
    """Read the current base table without its partition helper column."""
    schema = raw_schema().add("_transform_timestamp", "timestamp")
    return spark.read.schema(schema).parquet(latest_version_path(spark, root)).drop("_transform_date")


def write_staged(staged: DataFrame, root: str, observe=None) -> str:
    """Write a new version of the staged table, clustered by team and season."""
    rows = clustered(staged, "team_initials", "season_year")
    return write_version(observe(rows) if observe else rows, root)


def _staged_select_sql(at_sql: str) -> str:
    items = []
    for raw, staged, _, _ in PLAYER_COLUMNS:
        expr = "CAST(round(rk) AS BIGINT)" if raw == "rk" else f"{raw}"
        items.append(f"{expr} AS {staged}")
    items += [
        "CAST(timezone('UTC', _load_timestamp) AS DATE) AS _load_date",
        f"{at_sql} AS _transform_timestamp",
        "md5(player || '-' || CAST(year AS VARCHAR) || '-' || team_initials) AS player_id",
    ]
    return ",\n    ".join(items)


# Staged rows in DuckDB SQL at the default run time, as a CTE named ``staged``;
# the SQL statements of the reports start from it (RECURSIVE lets a later CTE
# of a statement refer to itself).
STAGED_PLAYERS_CTE = (
    "WITH RECURSIVE staged AS (\n  SELECT\n    "
    + _staged_select_sql("TIMESTAMPTZ '2026-10-01 00:00:00+00'")
    + "\n  FROM player_stats_raw\n  WHERE player <> 'Team Totals'\n)\n"
)

STAGED_PLAYERS_SQL = STAGED_PLAYERS_CTE + "SELECT * FROM staged"

BASE_PLAYERS_SQL = "SELECT *, TIMESTAMPTZ '2026-10-01 00:00:00+00' AS _transform_timestamp FROM player_stats_raw"

TEAM_PLAYERS_SQL = STAGED_PLAYERS_CTE + "SELECT * FROM staged WHERE team_initials = 'NYK'"
