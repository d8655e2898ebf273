"""Staging, leaders and reports on small made-up rosters with odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from hoopline.operators import ranking, regression, staging
from helpers import raw_rows

AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)

# Made-up roster: ties, NULL points, a totals row, a NULL name, one player on
# two teams, a name with comma, quotes and a non-ASCII letter.
ROSTER = [
    {"player": "Ann", "team_initials": "NYK", "year": 2024, "pts": 100, "rk": 1.0},
    {"player": "Bo", "team_initials": "NYK", "year": 2024, "pts": 100, "rk": 2.5},
    {"player": "Cy", "team_initials": "NYK", "year": 2024, "pts": None, "rk": -2.5},
    {"player": "Team Totals", "team_initials": "NYK", "year": 2024, "pts": 200},
    {"player": None, "team_initials": "NYK", "year": 2024, "pts": 999},
    {"player": "Ann", "team_initials": "ATL", "year": 2024, "pts": 40},
    {"player": 'Dončić, "D"', "team_initials": "ATL", "year": 2024, "pts": 70},
    {"player": "Ed", "team_initials": "NYK", "year": 2025, "pts": 50},
    {"player": "Flo", "team_initials": "NYK", "year": 2025, "pts": 10},
    {"player": "Gus", "team_initials": "MIL", "year": 2025, "pts": None},
]


def test_staging_drops_totals_and_nameless_rows_and_keys_rows(spark):
    staged = staging.staged_players(raw_rows(spark, ROSTER), AT)
    got = {(r.player_name, r.team_initials): r for r in staged.collect()}
    assert len(got) == 8
    assert ("Team Totals", "NYK") not in got
    assert got[("Ann", "NYK")].player_id == "fd3542acec507647796d777e4f1c6232"
    assert got[("Bo", "NYK")]["rank"] == 3
    assert got[("Cy", "NYK")]["rank"] == -3
    stamps = {r[0] for r in staged.select(F.unix_micros("_transform_timestamp")).collect()}
    assert stamps == {int(AT.timestamp()) * 1_000_000}
    assert staged.columns[-3:] == ["_load_date", "_transform_timestamp", "player_id"]


def test_load_date_is_the_utc_day_whatever_the_session_zone(spark):
    late = dt.datetime(2025, 10, 1, 23, 30, tzinfo=dt.timezone.utc)
    raw = raw_rows(spark, [{"player": "Ann", "team_initials": "NYK", "year": 2024, "_load_timestamp": late}])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        day = staging.staged_players(raw, AT).select("_load_date").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == dt.date(2025, 10, 1)


def test_scoring_leaders_keep_ties_and_all_null_groups(spark):
    staged = staging.staged_players(raw_rows(spark, ROSTER), AT)
    got = sorted((r.player_name, r.team_initials, r.year) for r in ranking.scoring_leaders(staged).collect())
    assert got == [
        ("Ann", "NYK", 2024),
        ("Bo", "NYK", 2024),
        ('Dončić, "D"', "ATL", 2024),
        ("Ed", "NYK", 2025),
        ("Gus", "MIL", 2025),
    ]


def test_scoring_leaders_are_sorted_by_year_then_team(spark):
    staged = staging.staged_players(raw_rows(spark, ROSTER), AT)
    order = [(r.year, r.team_initials) for r in ranking.scoring_leaders(staged).collect()]
    assert order == sorted(order)


def test_repeated_rows_stay_repeated_among_leaders(spark):
    rows = ROSTER + [ROSTER[0]]
    staged = staging.staged_players(raw_rows(spark, rows), AT)
    names = [r.player_name for r in ranking.scoring_leaders(staged).where("team_initials = 'NYK'").collect()]
    assert names.count("Ann") == 2


def test_league_leaders_span_teams(spark):
    staged = staging.staged_players(raw_rows(spark, ROSTER), AT)
    got = sorted((r.player_name, r.year) for r in ranking.league_scoring_leaders(staged).collect())
    assert got == [("Ann", 2024), ("Bo", 2024), ("Ed", 2025)]


def _supplied_points(spark, staged):
    """Predictions given by hand, as the golden rows state them."""
    predicted = {("Ann", "NYK"): 90.0, ("Bo", "NYK"): 130.0, ("Cy", "NYK"): 5.0, ("Ann", "ATL"): 40.0,
                 ('Dončić, "D"', "ATL"): 20.0, ("Ed", "NYK"): 50.0, ("Gus", "MIL"): 7.0}
    rows = []
    for r in staged.collect():
        p = predicted.get((r.player_name, r.team_initials))
        if p is not None:
            rows.append((r.player_id, r.points if r.points is not None else 0, p))
    return spark.createDataFrame(rows, "player_id string, points bigint, predicted_points double")


def test_team_points_labels(spark):
    staged = staging.staged_players(raw_rows(spark, ROSTER), AT)
    points = _supplied_points(spark, staged)
    got = {r.player_name: r.performance_vs_prediction for r in regression.team_points(staging.team_players(staged), points).collect()}
    assert got == {"Ann": "PLUS", "Bo": "MINUS", "Cy": "MEETS", "Ed": "MEETS", "Flo": "MEETS"}


def test_over_performers_pick_the_largest_shortfall(spark):
    staged = staging.staged_players(raw_rows(spark, ROSTER), AT)
    points = _supplied_points(spark, staged)
    got = [(r.season_year, r.player_name, r.points_delta) for r in regression.over_performers(staged, points).collect()]
    assert got == [(2024, "Bo", 30.0), (2025, "Gus", 7.0)]


def test_over_performers_break_ties_on_smallest_key(spark):
    rows = [
        {"player": "Xa", "team_initials": "NYK", "year": 2024, "pts": 10},
        {"player": "Xb", "team_initials": "NYK", "year": 2024, "pts": 10},
    ]
    staged = staging.staged_players(raw_rows(spark, rows), AT)
    points = staged.select("player_id", "points", F.lit(15.0).alias("predicted_points"))
    best = regression.over_performers(staged, points).first()
    smallest = min(r.player_id for r in staged.collect())
    expected_name = [r.player_name for r in staged.collect() if r.player_id == smallest][0]
    assert best.player_name == expected_name
