"""Request grid and fetch triage on small made-up tables."""

import datetime as dt

from hoopline.operators import crawl


def test_triage_examples(spark):
    # Made-up fetch errors.
    errors = [
        (1, "HTTP Error 429"),
        (2, "rate limit hit"),
        (3, "too many requests"),
        (4, "read 14290 bytes"),  # 429 inside a longer number still counts
        (5, "HTTP Error 404"),
        (6, None),
        (7, "Rate Limit exceeded"),
    ]
    pages = spark.createDataFrame(
        [(i, f"u{i}", "NYK", 2024, e) for i, e in errors],
        "page_id long, url string, team_initials string, season long, error string",
    )
    got = {r.page_id: r.outcome for r in crawl.triage_fetch_errors(pages).collect()}
    assert got == {1: "retry", 2: "retry", 3: "retry", 4: "retry", 5: "skip", 6: "ok", 7: "retry"}


def test_request_grid_edges(spark):
    teams = spark.createDataFrame(
        [("NYK", 2024, None), ("old", 1990, 1991), ("Odd", 2030, None), ("XYZ", 2000, 1999)],
        "team_initials string, first_season long, last_season long",
    )
    got = sorted((r.team_initials, r.year, r.url, r.blob_name) for r in crawl.request_grid(teams, last_year=2026).collect())
    assert got == [
        ("NYK", 2024, "https://stats.example.test/teams/NYK/2024.html", "landing/NYK/2024.csv"),
        ("NYK", 2025, "https://stats.example.test/teams/NYK/2025.html", "landing/NYK/2025.csv"),
        ("NYK", 2026, "https://stats.example.test/teams/NYK/2026.html", "landing/NYK/2026.csv"),
        ("old", 1990, "https://stats.example.test/teams/old/1990.html", "landing/old/1990.csv"),
        ("old", 1991, "https://stats.example.test/teams/old/1991.html", "landing/old/1991.csv"),
    ]


def test_refetch_queue_and_daily_summary(spark):
    # Made-up fetch history: url "a" never succeeds, url "b" succeeds on retry.
    t = dt.datetime(2026, 1, 1, 23, 0, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame(
        [
            (1, "a", "NYK", 2024, t, "HTTP Error 429"),
            (2, "a", "NYK", 2024, t + dt.timedelta(hours=2), "HTTP Error 404"),
            (3, "b", "NYK", 2025, t, "HTTP Error 429"),
            (4, "b", "NYK", 2025, t + dt.timedelta(minutes=1), None),
        ],
        "page_id long, url string, team_initials string, season long, fetched_at timestamp, error string",
    )
    queue = crawl.refetch_queue(pages).collect()
    assert [(r.url, r.attempts, r.last_error, r.last_outcome) for r in queue] == [("a", 2, "HTTP Error 404", "skip")]
    days = {str(r.fetch_date): (r.fetches, r.ok, r.retry, r.skip) for r in crawl.fetch_outcome_summary(pages).collect()}
    assert days == {"2026-01-01": (3, 1, 2, 0), "2026-01-02": (1, 0, 0, 1)}
