"""Job entry points: each reads the input tables from a folder and returns a
DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``{table}.parquet`` per input table (``teams``, ``team_pages``,
``landed_files``, ``load_log``, ``player_stats_raw``, ``players_current``,
``merge_inputs``).
Jobs that write tables return what they wrote. They write under ``root``, where
a rerun continues on the tables of the run before; by default that is a fresh
folder under the cluster's shared checkpoint folder.

Runs are repeatable: the run time ``at`` defaults to ``RUN_TIME`` rather
than the wall clock, so the same inputs give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators import audits, careers, compaction, consistency, crawl, history, load_sums, merge, quality, ranking, regression, staging
from hoopline.plans import loads, runs, user_models
from hoopline.sources import ingest, landing, pages
from hoopline.sources.any_layout import any_layout_schema
from hoopline.functions.layout import RAW_COLUMNS, raw_schema
from hoopline.sources.storage import checkpointed, new_workspace, read_latest, read_table, read_table_stream, write_version
from hoopline.sources.summaries import BatchSummaries
from hoopline.streaming import files_to_players, ingest_stream, leaders_stream, upsert_stream

# Default run time of the jobs: the first instant after the tables' time range.
RUN_TIME = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_stats_raw")


def _staged(spark: SparkSession, data_dir: str, at=RUN_TIME) -> DataFrame:
    return staging.staged_players(_raw(spark, data_dir), at)


def base_players(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Write the base table: raw rows stamped with the transform time."""
    root = root or new_workspace(spark, "base_players")
    staging.write_base(staging.base_players(_raw(spark, data_dir), at), root)
    return staging.read_base(spark, root)


def staged_players(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Write the staged table: renamed, dated and keyed player-seasons without totals rows."""
    root = root or new_workspace(spark, "staged_players")
    return spark.read.parquet(staging.write_staged(_staged(spark, data_dir, at), root))


def team_players(
    spark: SparkSession, data_dir: str, team: str = staging.FOCUS_TEAM, root: str | None = None
) -> DataFrame:
    """One team's player-seasons, as the view ``team_players`` over the staged table."""
    staging.team_players(staged_players(spark, data_dir, root=root), team).createOrReplaceTempView("team_players")
    return spark.table("team_players")


def _staged_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of each team-season's newest load, repeats removed."""
    return staging.staged_players(compaction.newest_loads(_raw(spark, data_dir)), RUN_TIME)


def scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top scorer of every team in every season, keeping ties."""
    return ranking.scoring_leaders(_staged(spark, data_dir))


def league_scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top scorer of each season across all teams, keeping ties."""
    return ranking.league_scoring_leaders(_staged(spark, data_dir))


def _table(name: str):
    def read(spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return read


_teams = _table("teams")
_pages = _table("team_pages")
_landed = _table("landed_files")
_ledger = _table("load_log")
_current = _table("players_current")


# -- crawl -------------------------------------------------------------------


def request_grid(spark: SparkSession, data_dir: str, last_year: int = crawl.LAST_YEAR) -> DataFrame:
    """Every team-season to scrape, with its page address and landing name."""
    return crawl.request_grid(_teams(spark, data_dir), last_year)


def triage_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page fetch classified as ok, retry (rate limited) or skip."""
    return crawl.triage_fetch_errors(_pages(spark, data_dir))


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages never fetched successfully, with their attempt history."""
    return crawl.refetch_queue(_pages(spark, data_dir))


def fetch_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily crawl health: fetches and their outcomes per UTC day."""
    return crawl.fetch_outcome_summary(_pages(spark, data_dir))


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each team-season of the grid got: fetched, landed, recorded, loaded."""
    return crawl.grid_coverage(
        crawl.request_grid(_teams(spark, data_dir)),
        _pages(spark, data_dir),
        _landed(spark, data_dir),
        _ledger(spark, data_dir),
        _raw(spark, data_dir),
    )


# -- landing and ingest ----------------------------------------------------------


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file checked against the raw layout before loading."""
    return landing.landing_file_validation(_landed(spark, data_dir))


def ingest_new_files(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Load each valid file not yet in the ledger, and record it there; returns
    the rows added. Invalid files are listed in the store's ``rejected`` folder."""
    root = root or new_workspace(spark, "ingest_new_files")
    store = ingest.LoadStore(root, _raw(spark, data_dir), _ledger(spark, data_dir))
    return store.batch(spark, ingest.run_ingest(spark, _landed(spark, data_dir), store, at).batch)


def ingest_any_layout(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Load each new file by column name, whatever its layout; returns the rows
    added, with columns that the raw table lacks in ``extra``."""
    root = root or new_workspace(spark, "ingest_any_layout")
    store = ingest.LoadStore(root, _raw(spark, data_dir), _ledger(spark, data_dir))
    batch = ingest.run_any_layout_ingest(spark, _landed(spark, data_dir), store, at).batch
    return store.batch(spark, batch, any_layout_schema())


def restore_landing_files(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Write expired landing files back from the raw table, under ``landing``;
    returns their records."""
    root = root or new_workspace(spark, "restore_landing_files")
    store = ingest.LoadStore(f"{root}/load", _raw(spark, data_dir), _ledger(spark, data_dir))
    return loads.restore_landing_files(spark, _raw(spark, data_dir), _landed(spark, data_dir), store, f"{root}/landing", at)


def full_refresh_ingest(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Replace the raw table and the ledger by a load of every valid landed file."""
    store = ingest.LoadStore(root or new_workspace(spark, "full_refresh_ingest"))
    ingest.run_full_refresh(spark, _landed(spark, data_dir), store, at)
    return store.raw(spark)


def reload_changed_files(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Bring corrected landing files into the raw table in place of their
    team-seasons' old rows; returns the whole raw table."""
    root = root or new_workspace(spark, "reload_changed_files")
    store = ingest.LoadStore(root, _raw(spark, data_dir), _ledger(spark, data_dir))
    return loads.reload_changed_files(spark, _landed(spark, data_dir), store, at)


def extract_load_run(
    spark: SparkSession,
    data_dir: str,
    at=RUN_TIME,
    teams: list[str] | None = None,
    years: list[int] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Extract and land the pages of chosen teams and seasons, load all new
    files, and report how far each team-season got."""
    tables = runs.EltTables(root or new_workspace(spark, "extract_load_run"))
    store = ingest.LoadStore(tables.load_store, _raw(spark, data_dir), _ledger(spark, data_dir))
    grid = crawl.request_grid(_teams(spark, data_dir))
    return loads.extract_load_run(
        spark, grid, _pages(spark, data_dir), _landed(spark, data_dir), store, tables, at, teams, years
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per file by an ingest run."""
    return ingest.load_counts(_landed(spark, data_dir), _ledger(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing listing against the ledger: new, loaded and expired names."""
    return ingest.ledger_reconciliation(_landed(spark, data_dir), _ledger(spark, data_dir))


def load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from landing to first recorded load of listed files."""
    return ingest.load_lag(_landed(spark, data_dir), _ledger(spark, data_dir))


# -- current table ---------------------------------------------------------------


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest transform time already in the current player table."""
    return merge.high_water_mark(_current(spark, data_dir))


def high_water_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows loaded after everything in the current player table."""
    raw = _raw(spark, data_dir)
    return merge.newer_than_target(raw, _current(spark, data_dir), "_load_timestamp")


def players_incremental_merge(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Upsert freshly staged rows into the current player table; rejected keys
    go to the quarantine table beside it."""
    tables = runs.TransformTables(root or new_workspace(spark, "players_incremental_merge"))
    return runs.update_current(spark, _staged(spark, data_dir, at), tables, _current(spark, data_dir))


def merge_outcome_counts(spark: SparkSession, data_dir: str, at=RUN_TIME) -> DataFrame:
    """Keys inserted, replaced and rejected, and rows kept, by one merge run."""
    result = merge.merge_upsert(_current(spark, data_dir), _staged(spark, data_dir, at))
    return merge.merge_outcome_counts(result)


def merge_key_outcomes(spark: SparkSession, data_dir: str, at=RUN_TIME) -> DataFrame:
    """Per key, what a merge run does with it, with source and target row counts."""
    return merge.merge_key_outcomes(merge.merge_upsert(_current(spark, data_dir), _staged(spark, data_dir, at)))


def current_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions each player-season has held across merge runs."""
    return history.current_table_history(read_table(spark, data_dir, "merge_inputs"))


def merge_quarantine(spark: SparkSession, data_dir: str, at=RUN_TIME) -> DataFrame:
    """Staged rows of the keys a merge run rejects, for review."""
    return merge.merge_upsert(_current(spark, data_dir), _staged(spark, data_dir, at)).quarantined


def players_full_refresh(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Replace the current player table by one built from staged rows alone."""
    tables = runs.TransformTables(root or new_workspace(spark, "players_full_refresh"))
    return runs.update_current(spark, _staged(spark, data_dir, at), tables, full_refresh=True)


def orphaned_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows whose key no raw row produces any more."""
    return audits.orphaned_target_keys(_current(spark, data_dir), _staged(spark, data_dir))


# -- checks and audits -------------------------------------------------------------


def check_unique_player_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-season keys that occur more than once among staged rows."""
    return quality.check_unique(_staged(spark, data_dir), "player_id")


def check_null_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without a player name (staging drops them)."""
    return quality.check_not_null(_raw(spark, data_dir), "player")


def check_only_team(spark: SparkSession, data_dir: str, value: str = staging.FOCUS_TEAM) -> DataFrame:
    """Staged rows of any team but the focus team; NULL teams pass."""
    return quality.check_only_value(_staged(spark, data_dir), "team_initials", value)


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of a team-season: do players' points add up to the totals row?"""
    return audits.totals_reconciliation(_raw(spark, data_dir))


def compact_raw_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the raw table by one that holds each team-season's newest load once."""
    root = root or new_workspace(spark, "compact_raw_table")
    raw = read_latest(spark, root)
    compacted = compaction.newest_loads(_raw(spark, data_dir) if raw is None else raw)
    return spark.read.parquet(write_version(compacted, root))


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's seasons, teams, totals and best season."""
    return careers.player_careers(_staged_newest(spark, data_dir))


def next_season_forecast(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every player's forecast points in the season after each of theirs."""
    forecast = careers.next_season_forecast(_staged_newest(spark, data_dir))
    return spark.read.parquet(write_version(forecast, root or new_workspace(spark, "next_season_forecast")))


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-seasons that reached the raw table more than once."""
    return audits.duplicate_loads(_raw(spark, data_dir))


def points_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-seasons whose raw rows disagree on points."""
    return audits.points_revisions(_raw(spark, data_dir))


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: roster size, points, best scorer's points, ages.
    Only the newest load of a team-season counts, and repeated rows count once."""
    return audits.team_season_summary(_staged_newest(spark, data_dir))


def reload_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-seasons whose newest page is newer than their newest raw load."""
    return audits.reload_candidates(_pages(spark, data_dir), _raw(spark, data_dir))


def approx_distinct_players_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct player names per season, with exact row counts."""
    return audits.approx_distinct_players_by_season(_staged(spark, data_dir))


def points_percentiles_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of points per season."""
    return audits.points_percentiles_by_season(_staged(spark, data_dir))


# -- points model -------------------------------------------------------------------


def player_points(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write predicted points for every staged player-season, from a fitted linear model."""
    points = regression.player_points(_staged(spark, data_dir))
    return spark.read.parquet(write_version(points, root or new_workspace(spark, "player_points")))


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted intercept and coefficients of the points model."""
    return regression.model_coefficients(spark, regression.fit_points_model(_staged(spark, data_dir)))


def points_model_refresh(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Load new files and bring the points model up to date from sums kept per
    load; returns its coefficients. Each team-season's newest load counts, and
    only batches that no earlier run summed up are read."""
    store = _store_with_new_files(spark, data_dir, at, root or new_workspace(spark, "points_model_refresh"))
    sums = BatchSummaries(store, "model_sums", load_sums.load_sums)
    sums.refresh(spark)
    model = load_sums.fit_from_sums(load_sums.newest_load_sums(sums.read(spark)))
    return regression.model_coefficients(spark, model)


def unique_key_refresh(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Load new files and test that player-season keys are unique in the whole
    raw table, counting only the keys of new loads; returns the repeated keys."""
    store = _store_with_new_files(spark, data_dir, at, root or new_workspace(spark, "unique_key_refresh"))
    counts = BatchSummaries(store, "key_counts", load_sums.key_counts)
    counts.refresh(spark)
    return load_sums.repeated_keys(counts.read(spark))


def _store_with_new_files(spark: SparkSession, data_dir: str, at, root: str) -> ingest.LoadStore:
    store = ingest.LoadStore(root, _raw(spark, data_dir), _ledger(spark, data_dir))
    ingest.run_ingest(spark, _landed(spark, data_dir), store, at)
    return store


def model_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the points model on held-out and on training rows."""
    staged = _staged(spark, data_dir)
    return regression.holdout_metrics(staged, regression.fit_points_model(staged))


def prediction_residuals_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the points model misses, per team and season."""
    staged = _staged(spark, data_dir)
    return regression.prediction_residuals_by_team(staged, regression.fit_points_model(staged))


def player_performance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player-season's actual against predicted points, labelled."""
    staged = _staged(spark, data_dir)
    return regression.player_performance_labels(staged, regression.fit_points_model(staged))


def team_points(spark: SparkSession, data_dir: str, team: str = staging.FOCUS_TEAM) -> DataFrame:
    """The focus team's actual against predicted points, labelled."""
    staged = _staged(spark, data_dir)
    points = regression.player_points(staged)
    return regression.team_points(staging.team_players(staged, team), points)


def over_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the player-season furthest below its predicted points."""
    staged = _staged(spark, data_dir)
    return regression.over_performers(staged, regression.player_points(staged))


def data_quality_suite(spark: SparkSession, data_dir: str, at=RUN_TIME) -> DataFrame:
    """The project's nine data tests: failures and status per test."""
    # Four models and their tests read the staged rows: build them once.
    staged = checkpointed(_staged(spark, data_dir, at))
    models = {
        "staged_players": staged,
        "players_incremental_merge": merge.merge_upsert(_current(spark, data_dir), staged).table,
        "team_players": staging.team_players(staged),
        # Its tests read the key alone, which the predictions leave as it is.
        "player_points": regression.model_inputs(staged),
    }
    return quality.check_suite(models)


# -- pages and consistency --------------------------------------------------------


def extract_team_pages(spark: SparkSession, data_dir: str, at=RUN_TIME, root: str | None = None) -> DataFrame:
    """Land the last table of each url's latest page, one CSV per team-season
    under ``landing``; returns the rows. Failed fetches are listed, to retry or
    to skip, in the table ``fetch_errors``."""
    root = root or new_workspace(spark, "extract_team_pages")
    fetches = _pages(spark, data_dir)
    write_version(crawl.triage_fetch_errors(fetches).where("outcome <> 'ok'"), f"{root}/fetch_errors")
    rows = checkpointed(pages.page_rows(fetches, at))
    checkpointed(landing.write_landing_files(rows, f"{root}/landing", "_row_no"))
    return rows.select(*RAW_COLUMNS)


def landing_write_report(spark: SparkSession, data_dir: str, at=RUN_TIME) -> DataFrame:
    """Extract every url's latest page and land it; one row per file written
    (landing name, team-season, data rows, bytes)."""
    root = f"{new_workspace(spark, 'landing_write_report')}/landing"
    rows = pages.page_rows(_pages(spark, data_dir), at)
    return checkpointed(landing.write_landing_files(rows, root, "_row_no"))


def page_extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful fetch: was a usable stats table found, and how many rows."""
    return pages.page_extraction_report(_pages(spark, data_dir))


def page_raw_consistency(spark: SparkSession, data_dir: str, at=RUN_TIME) -> DataFrame:
    """Rows scraped from pages against raw rows loaded for the same team-season."""
    return consistency.page_raw_consistency(
        pages.extract_team_pages(_pages(spark, data_dir), at), _raw(spark, data_dir)
    )


def relanded_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded landing files whose content no longer matches any load."""
    recorded = ingest.recorded_files(_landed(spark, data_dir), _ledger(spark, data_dir))
    checked = landing.validate_files(recorded).where("valid")
    return consistency.relanded_changed_files(checked, _raw(spark, data_dir))


# -- streams ------------------------------------------------------------------------
#
# Each stream job starts its query over the input table's files, processes
# everything available, stops, and returns the table the stream maintains.


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows loaded by the file-ingest stream, each new valid file once."""
    table = ingest_stream.StreamLoadTable(new_workspace(spark, "stream_ingest_files"))
    files = read_table_stream(spark, data_dir, "landed_files", ingest_stream.LANDED_SCHEMA)
    ingest_stream.start_ingest_stream(files, table, _ledger(spark, data_dir)).awaitTermination()
    return table.raw(spark)


def stream_upsert_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current player table kept up to date by the upsert stream."""
    table = upsert_stream.StreamUpsertTable(new_workspace(spark, "stream_upsert_players"))
    raw = read_table_stream(spark, data_dir, "player_stats_raw", raw_schema())
    upsert_stream.start_upsert_stream(raw, table).awaitTermination()
    return table.current(spark, _current(spark, data_dir))


def stream_files_to_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current player table kept up to date straight from landing files;
    rejected keys go to the ``quarantine`` table with their rows."""
    table = files_to_players.StreamPlayerTable(new_workspace(spark, "stream_files_to_players"))
    files = read_table_stream(spark, data_dir, "landed_files", ingest_stream.LANDED_SCHEMA)
    files_to_players.start_player_stream(files, table, _ledger(spark, data_dir)).awaitTermination()
    write_version(table.quarantine(spark), f"{table.root}/quarantine")
    return table.current(spark, _current(spark, data_dir))


def stream_scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-season scoring leaders kept current by the leaders stream."""
    table = leaders_stream.StreamLeaderTable(new_workspace(spark, "stream_scoring_leaders"))
    raw = read_table_stream(spark, data_dir, "player_stats_raw", raw_schema())
    leaders_stream.start_leaders_stream(raw, table).awaitTermination()
    return table.leaders(spark)


# -- whole runs ------------------------------------------------------------------------
#
# A run writes its tables under ``root`` and appends the outcome of every model
# and data test to the audit table there. Failed tests stop nothing unless
# ``stop_on_error`` is set; then they stop the models that depend on the tested one.


def _transform(spark: SparkSession, data_dir: str, root: str, at, run_ml: bool, stop_on_error: bool) -> DataFrame:
    log = runs.transform_run(
        spark,
        _raw(spark, data_dir),
        runs.TransformTables(root),
        _current(spark, data_dir),
        at,
        run_ml,
        block_dependents=stop_on_error,
    )
    runs.append_audit(log.table(spark), f"{root}/audit")
    return log.summary(spark)


def transform_run(
    spark: SparkSession, data_dir: str, at=RUN_TIME, stop_on_error: bool = False, root: str | None = None
) -> DataFrame:
    """Rebuild base, staging, the incremental table, team view and leaders, with
    tests between them; one row per model with its rows and failed tests."""
    return _transform(spark, data_dir, root or new_workspace(spark, "transform_run"), at, False, stop_on_error)


def transform_run_with_ml(
    spark: SparkSession, data_dir: str, at=RUN_TIME, stop_on_error: bool = False, root: str | None = None
) -> DataFrame:
    """The transform run with the points model, team points and over-performers."""
    return _transform(spark, data_dir, root or new_workspace(spark, "transform_run_with_ml"), at, True, stop_on_error)


def user_models_run(
    spark: SparkSession, data_dir: str, models=user_models.EXAMPLES, at=RUN_TIME, stop_on_error: bool = False, root: str | None = None
) -> DataFrame:
    """Build the models that a user wrote from the raw, staged and current
    player tables; one row per model with its rows and failed tests."""
    root = root or new_workspace(spark, "user_models_run")
    tables = {
        "player_stats_raw": _raw(spark, data_dir),
        "players_current": _current(spark, data_dir),
        "staged_players": _staged(spark, data_dir, at),
    }
    log = user_models.run_user_models(spark, models, tables, root, stop_on_error)
    runs.append_audit(log.table(spark), f"{root}/audit")
    return log.summary(spark)


def _elt(spark: SparkSession, data_dir: str, root: str, at) -> runs.RunLog:
    return runs.elt_run(
        spark,
        _pages(spark, data_dir),
        _landed(spark, data_dir),
        _ledger(spark, data_dir),
        _raw(spark, data_dir),
        _current(spark, data_dir),
        runs.EltTables(root),
        at,
        run_ml=True,
        block_dependents=False,
    )


def elt_run(spark: SparkSession, data_dir: str, at=RUN_TIME) -> DataFrame:
    """One run from pages to reports: extract, land, ingest, transform, model.
    One row per model and data test, in order."""
    return _elt(spark, data_dir, new_workspace(spark, "elt_run"), at).table(spark)


def run_audit(spark: SparkSession, data_dir: str, at=RUN_TIME) -> DataFrame:
    """The audit table after a run appended its model and test outcomes."""
    root = new_workspace(spark, "run_audit")
    log = _elt(spark, data_dir, f"{root}/run", at)
    runs.append_audit(log.table(spark), f"{root}/audit")
    return spark.read.parquet(f"{root}/audit")
