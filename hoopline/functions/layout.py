"""Column layouts of the player tables.

Every stage of the job sees the same 33 columns: a page's stats table and a
landing file carry them under their published headers, the raw table under
short snake-case names, and the staged table under descriptive names plus
three derived columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One entry per raw column, in file order:
# (raw column, staged column, Spark type, page / landing-file header).
PLAYER_COLUMNS = [
    ("rk", "rank", "double", "Rk"),
    ("player", "player_name", "string", "Player"),
    ("age", "age", "double", "Age"),
    ("pos", "position", "string", "Pos"),
    ("g", "games_played", "bigint", "G"),
    ("gs", "games_started", "bigint", "GS"),
    ("mp", "minutes_played", "bigint", "MP"),
    ("fg", "field_goals", "bigint", "FG"),
    ("fga", "field_goals_attempted", "bigint", "FGA"),
    ("fg_pct", "field_goal_percentage", "double", "FG%"),
    ("fg3", "three_point_field_goals", "bigint", "3P"),
    ("fg3a", "three_point_field_goals_attempted", "bigint", "3PA"),
    ("fg3_pct", "three_point_field_goal_percentage", "double", "3P%"),
    ("fg2", "two_point_field_goals", "bigint", "2P"),
    ("fg2a", "two_point_field_goals_attempted", "bigint", "2PA"),
    ("fg2_pct", "two_point_field_goal_percentage", "double", "2P%"),
    ("efg_pct", "effective_field_goal_percentage", "double", "eFG%"),
    ("ft", "free_throws", "bigint", "FT"),
    ("fta", "free_throws_attempted", "bigint", "FTA"),
    ("ft_pct", "free_throw_percentage", "double", "FT%"),
    ("orb", "offensive_rebounds", "bigint", "ORB"),
    ("drb", "defensive_rebounds", "bigint", "DRB"),
    ("trb", "total_rebounds", "bigint", "TRB"),
    ("ast", "assists", "bigint", "AST"),
    ("stl", "steals", "bigint", "STL"),
    ("blk", "blocks", "bigint", "BLK"),
    ("tov", "turnovers", "bigint", "TOV"),
    ("pf", "personal_fouls", "bigint", "PF"),
    ("pts", "points", "bigint", "PTS"),
    ("awards", "awards", "string", "Awards"),
    ("year", "season_year", "bigint", "year"),
    ("team_initials", "team_initials", "string", "team_initials"),
    ("_load_timestamp", "_load_timestamp", "timestamp", "_load_timestamp"),
]

RAW_COLUMNS = [c[0] for c in PLAYER_COLUMNS]
RAW_TYPES = {c[0]: c[2] for c in PLAYER_COLUMNS}
FILE_HEADER = [c[3] for c in PLAYER_COLUMNS]

# The 30 statistics columns that a page's table holds (Rk through Awards).
STAT_COLUMNS = RAW_COLUMNS[:30]
PAGE_HEADER = FILE_HEADER[:30]

STAGED_COLUMNS = [c[1] for c in PLAYER_COLUMNS] + [
    "_load_date",
    "_transform_timestamp",
    "player_id",
]

_TYPES = {
    "double": T.DoubleType(),
    "string": T.StringType(),
    "bigint": T.LongType(),
    "timestamp": T.TimestampType(),
}


def raw_schema() -> T.StructType:
    """Schema of the raw table (and of a landing file's records)."""
    return T.StructType(
        [T.StructField(name, _TYPES[typ], True) for name, _, typ, _ in PLAYER_COLUMNS]
    )


def staged_schema() -> T.StructType:
    """Schema of the staged player table."""
    fields = [
        T.StructField(staged, T.LongType() if raw == "rk" else _TYPES[typ], True)
        for raw, staged, typ, _ in PLAYER_COLUMNS
    ]
    fields += [
        T.StructField("_load_date", T.DateType(), True),
        T.StructField("_transform_timestamp", T.TimestampType(), True),
        T.StructField("player_id", T.StringType(), True),
    ]
    return T.StructType(fields)


LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("blob_name", T.StringType(), False),
        T.StructField("uploaded_at", T.TimestampType(), False),
    ]
)
