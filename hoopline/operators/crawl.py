"""The crawl: which team-season pages to fetch, and how fetching went.

The request grid is one row per team and season, generated per team with
``sequence``/``explode`` (no cross join). Fetch outcomes are classified with
a built-in string match; per-url and per-day reports are grouped aggregates
that keep the last attempt as the ``max`` of a struct, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import fetch_outcome, page_url, utc_date

# Address of a team-season page, and name of its landing file.
PAGE_URL_TEMPLATE = "https://stats.example.test/teams/%s/%d.html"
LANDING_NAME_TEMPLATE = "landing/%s/%d.csv"

# Last season of the grid for teams that are still active.
LAST_YEAR = 2026


def request_grid(
    teams: DataFrame,
    last_year: int = LAST_YEAR,
    url_template: str = PAGE_URL_TEMPLATE,
    blob_template: str = LANDING_NAME_TEMPLATE,
) -> DataFrame:
    """Every (team, season) to scrape, with its page address and landing name."""
    first = F.col("first_season")
    last = F.coalesce(F.col("last_season"), F.lit(last_year))
    seasons = F.when(first <= last, F.sequence(first, last))
    per_team = teams.select("team_initials", F.explode(seasons).alias("year"))
    return per_team.select(
        F.col("year").cast("long").alias("year"),
        "team_initials",
        page_url(url_template, "team_initials", "year").alias("url"),
        page_url(blob_template, "team_initials", "year").alias("blob_name"),
    )


def triage_fetch_errors(pages: DataFrame) -> DataFrame:
    """Each fetch labelled 'ok', 'retry' (rate limited) or 'skip'."""
    return pages.select("page_id", "url", "team_initials", "season", fetch_outcome("error").alias("outcome"))


def refetch_queue(pages: DataFrame) -> DataFrame:
    """Urls never fetched successfully, with attempts and the last error."""
    last = F.max(F.struct("fetched_at", "page_id", "error", "team_initials", "season"))
    per_url = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("error").isNull()).alias("_ok"),
        last.alias("_last"),
    )
    return per_url.where(F.col("_ok") == 0).select(
        "url",
        F.col("_last.team_initials").alias("team_initials"),
        F.col("_last.season").alias("season"),
        F.col("attempts").cast("long"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_last.error").alias("last_error"),
        fetch_outcome(F.col("_last.error")).alias("last_outcome"),
    )


def fetch_outcome_summary(pages: DataFrame) -> DataFrame:
    """Fetches and outcomes per UTC day."""
    outcome = fetch_outcome("error")
    return (
        pages.groupBy(utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(outcome == "ok").alias("ok"),
            F.count_if(outcome == "retry").alias("retry"),
            F.count_if(outcome == "skip").alias("skip"),
        )
        .select(
            "fetch_date",
            *[F.col(c).cast("long").alias(c) for c in ("fetches", "ok", "retry", "skip")],
        )
    )


def latest_successful_fetch(pages: DataFrame) -> DataFrame:
    """Per url, the page_id of the newest fetch without error (then largest id)."""
    ok = pages.where(F.col("error").isNull())
    return ok.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_m")).select(
        F.col("_m.page_id").alias("page_id")
    )


def grid_coverage(
    grid: DataFrame, pages: DataFrame, landed: DataFrame, ledger: DataFrame, raw: DataFrame
) -> DataFrame:
    """How far each grid cell got: fetched, landed, recorded, loaded rows.

    Each side is reduced to one row per cell (or name) before the left joins,
    so no join multiplies grid rows.
    """
    fetched = (
        pages.where(F.col("error").isNull())
        .select("team_initials", F.col("season").alias("year"))
        .distinct()
        .withColumn("fetched_ok", F.lit(True))
    )
    landed_names = landed.select("blob_name").distinct().withColumn("landed", F.lit(True))
    ledger_names = ledger.select("blob_name").distinct().withColumn("in_ledger", F.lit(True))
    raw_rows = raw.groupBy("team_initials", "year").agg(F.count(F.lit(1)).alias("raw_rows"))
    joined = (
        grid.join(fetched, ["team_initials", "year"], "left")
        .join(landed_names, "blob_name", "left")
        .join(ledger_names, "blob_name", "left")
        .join(raw_rows, ["team_initials", "year"], "left")
    )
    return joined.select(
        "team_initials",
        "year",
        F.coalesce("fetched_ok", F.lit(False)).alias("fetched_ok"),
        F.coalesce("landed", F.lit(False)).alias("landed"),
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
    )


# The same results stated in DuckDB SQL, for tests.
_OUTCOME_SQL = """CASE WHEN {e} IS NULL THEN 'ok'
       WHEN upper({e}) LIKE '%TOO MANY REQUESTS%' OR upper({e}) LIKE '%429%'
            OR upper({e}) LIKE '%RATE LIMIT%' THEN 'retry'
       ELSE 'skip' END"""

REQUEST_GRID_SQL = """
SELECT CAST(y AS BIGINT) AS year, team_initials,
       'https://stats.example.test/teams/' || team_initials || '/' || y || '.html' AS url,
       'landing/' || team_initials || '/' || y || '.csv' AS blob_name
FROM teams, range(first_season, coalesce(last_season, 2026) + 1) AS r(y)
"""

TRIAGE_FETCH_ERRORS_SQL = f"""
SELECT page_id, url, team_initials, season, {_OUTCOME_SQL.format(e="error")} AS outcome
FROM team_pages
"""

REFETCH_QUEUE_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
         count(*) OVER (PARTITION BY url) AS attempts,
         count(*) FILTER (WHERE error IS NULL) OVER (PARTITION BY url) AS oks
  FROM team_pages
)
SELECT url, team_initials, season, attempts, fetched_at AS last_fetched_at, error AS last_error,
       {_OUTCOME_SQL.format(e="error")} AS last_outcome
FROM ranked WHERE rn = 1 AND oks = 0
"""

FETCH_OUTCOME_SUMMARY_SQL = f"""
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS fetches,
       count(*) FILTER (WHERE o = 'ok') AS ok, count(*) FILTER (WHERE o = 'retry') AS retry,
       count(*) FILTER (WHERE o = 'skip') AS skip
FROM (SELECT fetched_at, {_OUTCOME_SQL.format(e="error")} AS o FROM team_pages)
GROUP BY 1
"""

GRID_COVERAGE_SQL = f"""
WITH grid AS ({REQUEST_GRID_SQL})
SELECT g.team_initials, g.year,
       EXISTS (SELECT 1 FROM team_pages p WHERE p.team_initials = g.team_initials
               AND p.season = g.year AND p.error IS NULL) AS fetched_ok,
       EXISTS (SELECT 1 FROM landed_files l WHERE l.blob_name = g.blob_name) AS landed,
       EXISTS (SELECT 1 FROM load_log l WHERE l.blob_name = g.blob_name) AS in_ledger,
       (SELECT count(*) FROM player_stats_raw r WHERE r.team_initials = g.team_initials
               AND r.year = g.year) AS raw_rows
FROM grid g
"""
