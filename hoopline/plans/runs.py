"""Whole runs: transform (base to reports) and extract-load-transform.

A run builds the models in a fixed order, writes each one that is a table,
and runs the data tests of a model right after building it. A test with
status ``error`` stops every model that depends, directly or not, on the
tested model; ``warn`` only reports. Each step's outcome (rows written,
test failures, status, start and end time) is a row of the returned table,
which ``append_audit`` adds to an audit table.

Row counts come from ``Observation`` metrics gathered during the write
itself, so counting costs no extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.layout import staged_schema
from hoopline.operators import merge, quality, ranking, regression, staging
from hoopline.operators.crawl import triage_fetch_errors
from hoopline.sources import ingest, landing, pages, parted
from hoopline.sources.storage import checkpointed, write_version

# Which models read which: a failed error-level test on a model skips
# everything downstream of it.
DEPENDENTS = {
    "base_players": ["staged_players"],
    "staged_players": [
        "players_incremental_merge",
        "team_players",
        "scoring_leaders",
        "player_points",
        "over_performers",
    ],
    "team_players": ["team_points"],
    "player_points": ["team_points", "over_performers"],
}

# Where each model belongs, and whether it is kept as a table or read as a view.
LAYERS = {
    "base_players": ("base", "table"),
    "staged_players": ("staging", "table"),
    "players_incremental_merge": ("staging", "table"),
    "team_players": ("staging", "view"),
    "scoring_leaders": ("reporting", "view"),
    "player_points": ("analytics", "table"),
    "team_points": ("analytics", "table"),
    "over_performers": ("reporting", "view"),
}

OUTCOME_SCHEMA = (
    "run_id string, step bigint, kind string, name string, check_name string, column_name string, "
    "severity string, status string, row_count bigint, failures bigint, started_at timestamp, finished_at timestamp"
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class RunLog:
    """Outcomes of one run, in order."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    rows: list[tuple] = field(default_factory=list)
    blocked: set[str] = field(default_factory=set)
    #: Whether a failed error-level test skips the models downstream of it.
    block_dependents: bool = True
    #: Layer and kind of the models that the summary lists.
    layers: dict[str, tuple[str, str]] = field(default_factory=lambda: dict(LAYERS))

    def model(self, name: str, status: str, row_count: int | None, started: dt.datetime) -> None:
        self.rows.append(
            (self.run_id, len(self.rows) + 1, "model", name, None, None, None, status, row_count, None, started, _now())
        )

    def checks(self, results: list, started: dt.datetime) -> None:
        for r in results:
            self.rows.append(
                (
                    self.run_id,
                    len(self.rows) + 1,
                    "check",
                    r["model"],
                    r["check_name"],
                    r["column_name"],
                    r["severity"],
                    r["status"],
                    None,
                    int(r["failures"]),
                    started,
                    _now(),
                )
            )
        if self.block_dependents:
            self.blocked |= quality.blocked_models(results, DEPENDENTS)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, OUTCOME_SCHEMA)

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row per model: its rows (NULL if it was skipped)
        and how many of its tests failed at each severity."""
        rows = []
        for _, _, kind, name, *_, row_count, _, _, _ in self.rows:
            if kind == "model" and name in self.layers:
                statuses = [r[7] for r in self.rows if r[2] == "check" and r[3] == name]
                rows.append((name, *self.layers[name], row_count, statuses.count(quality.ERROR), statuses.count(quality.WARN)))
        schema = "model string, layer string, kind string, row_count bigint, failed_checks bigint, warnings bigint"
        return spark.createDataFrame(rows, schema)


def write_observed(write) -> tuple[str, int]:
    """Call ``write(observe)`` and return (its result, rows written).

    ``observe`` attaches a row-count metric to the DataFrame the writer
    finally writes; the count arrives with the write's own job.
    """
    seen = Observation()

    def observe(df: DataFrame) -> DataFrame:
        return df.observe(seen, F.count(F.lit(1)).alias("rows"))

    result = write(observe)
    return result, int(seen.get["rows"])


@dataclass
class TransformTables:
    """Where a transform run keeps its tables (each a versioned table)."""

    root: str
    #: Parts of the current player table. A merge rewrites a part whole, so
    #: there should be many for a large table; set when it is first written.
    parts: int = 64

    @property
    def base(self) -> str:
        return f"{self.root}/base_players"

    @property
    def staged(self) -> str:
        return f"{self.root}/staged_players"

    @property
    def current(self) -> str:
        return f"{self.root}/players_current"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/players_quarantine"

    @property
    def player_points(self) -> str:
        return f"{self.root}/player_points"

    @property
    def team_points(self) -> str:
        return f"{self.root}/team_points"


def _checks_for(model: str, team: str) -> list[quality.Check]:
    return [replace(c, value=team) if c.value else c for c in quality.PROJECT_CHECKS if c.model == model]


def _run_checks(log: RunLog, name: str, model: DataFrame, team: str) -> None:
    started = _now()
    results = quality.check_suite({name: model}, _checks_for(name, team)).collect()
    log.checks([r.asDict() for r in results], started)


def update_current(
    spark: SparkSession,
    staged: DataFrame,
    tables: TransformTables,
    start: DataFrame | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Merge staged rows into the current player table, or rebuild it from them.

    ``start`` stands for the table until its first version is written. After
    that a merge reads and writes only the parts of the table that hold an
    accepted key. Rejected keys go to the quarantine table with their rows.
    Returns the table.
    """
    schema = staged_schema()
    parts, _, versions = parted.part_folders(spark, tables.current)
    if full_refresh or parts is None:
        result = merge.players_full_refresh(staged) if full_refresh else merge.merge_upsert(start, staged)
        parted.write_parts(result.table, tables.current, merge.KEY, tables.parts, whole=True)
    else:
        target = parted.read_parts(spark, tables.current, schema)
        # Merged into nothing, the new rows are the accepted ones alone.
        result = merge.merge_upsert(None, merge.newer_than_target(staged, target), high_water_column=None)
        whole = versions >= parted.MOST_VERSIONS
        changed = result.accepted_keys.select(parted.part_of(merge.KEY, parts).alias("part")).distinct()
        changed = None if whole else [r.part for r in changed.collect()]
        if whole or changed:
            held = parted.read_parts(spark, tables.current, schema, changed)
            kept = held.join(result.accepted_keys, merge.KEY, "left_anti").select(*held.columns)
            parted.write_parts(kept.unionByName(result.table.select(*held.columns)), tables.current, merge.KEY, parts, whole)
    write_version(result.quarantined, tables.quarantine)
    return parted.read_parts(spark, tables.current, schema)


def _write_report(spark: SparkSession, log: RunLog, tables: TransformTables, name: str, report: DataFrame) -> DataFrame:
    """Keep a report under the run's root, and name it as a view in the
    session's catalog, where later sessions find it."""
    started = _now()
    path, n = write_observed(lambda o: write_version(o(report), f"{tables.root}/{name}"))
    log.model(name, "success", n, started)
    spark.catalog.dropTempView(name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)


def transform_run(
    spark: SparkSession,
    raw: DataFrame,
    tables: TransformTables,
    current_start: DataFrame | None = None,
    at: dt.datetime | None = None,
    run_ml: bool = False,
    team: str = staging.FOCUS_TEAM,
    log: RunLog | None = None,
    full_refresh: bool = False,
    block_dependents: bool = True,
) -> RunLog:
    """Build base, staging, the incremental table, the team's players and leaders
    (and with ``run_ml`` the points model, team points and over-performers),
    testing each model after it is built. ``full_refresh`` rebuilds the
    current table from the staged rows alone instead of merging into it.
    A failed error-level test skips the models downstream of the tested one;
    without ``block_dependents`` it is only reported."""
    log = log or RunLog(block_dependents=block_dependents)
    at = at or _now()

    started = _now()
    _, n = write_observed(lambda o: staging.write_base(staging.base_players(raw, at), tables.base, o))
    log.model("base_players", "success", n, started)

    started = _now()
    staged_path, n = write_observed(
        lambda o: staging.write_staged(staging.stage_players(staging.read_base(spark, tables.base)), tables.staged, o)
    )
    log.model("staged_players", "success", n, started)
    staged = spark.read.parquet(staged_path)
    _run_checks(log, "staged_players", staged, team)

    if "players_incremental_merge" in log.blocked:
        log.model("players_incremental_merge", "skipped", None, _now())
    else:
        started = _now()
        current = update_current(spark, staged, tables, current_start, full_refresh)
        log.model("players_incremental_merge", "success", current.count(), started)
        _run_checks(log, "players_incremental_merge", current, team)

    if "team_players" in log.blocked:
        log.model("team_players", "skipped", None, _now())
    else:
        roster = _write_report(spark, log, tables, "team_players", staging.team_players(staged, team))
        _run_checks(log, "team_players", roster, team)

    if "scoring_leaders" in log.blocked:
        log.model("scoring_leaders", "skipped", None, _now())
    else:
        _write_report(spark, log, tables, "scoring_leaders", ranking.scoring_leaders(staged))

    if not run_ml:
        return log

    points = None
    if "player_points" in log.blocked:
        log.model("player_points", "skipped", None, _now())
    else:
        started = _now()
        model = regression.fit_points_model(staged)
        points_path, n = write_observed(
            lambda o: write_version(o(regression.player_points(staged, model)), tables.player_points)
        )
        points = spark.read.parquet(points_path)
        log.model("player_points", "success", n, started)
        _run_checks(log, "player_points", points, team)

    if "team_points" in log.blocked or points is None:
        log.model("team_points", "skipped", None, _now())
    else:
        started = _now()
        _, n = write_observed(
            lambda o: write_version(o(regression.team_points(staging.team_players(staged, team), points)), tables.team_points)
        )
        log.model("team_points", "success", n, started)

    if "over_performers" in log.blocked or points is None:
        log.model("over_performers", "skipped", None, _now())
    else:
        _write_report(spark, log, tables, "over_performers", regression.over_performers(staged, points))
    return log


@dataclass
class EltTables:
    """Folders of an extract-load-transform run under ``root``."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def load_store(self) -> str:
        return f"{self.root}/load"

    @property
    def transform(self) -> TransformTables:
        return TransformTables(f"{self.root}/models")


def chosen_pages(team_pages: DataFrame, teams: list[str] | None, seasons: list[int] | None) -> DataFrame:
    """The page fetches of some teams and seasons (``None``: of all)."""
    for column, values in (("team_initials", teams), ("season", seasons)):
        if values is not None:
            team_pages = team_pages.where(F.col(column).isin(values))
    return team_pages


def elt_run(
    spark: SparkSession,
    team_pages: DataFrame,
    listing: DataFrame,
    ledger: DataFrame,
    raw: DataFrame,
    current: DataFrame | None,
    tables: EltTables,
    at: dt.datetime | None = None,
    run_ml: bool = False,
    full_refresh: bool = False,
    block_dependents: bool = True,
    teams: list[str] | None = None,
    seasons: list[int] | None = None,
) -> RunLog:
    """Pages to reports: triage fetches, extract and land one CSV per
    team-season, load new files once, then the transform run. With
    ``full_refresh`` both the raw table and the current table are rebuilt.
    ``teams`` and ``seasons`` limit the pages that are extracted. See
    :func:`transform_run` for ``block_dependents``."""
    at = at or _now()
    log = RunLog(block_dependents=block_dependents)
    team_pages = chosen_pages(team_pages, teams, seasons)

    started = _now()
    triage = triage_fetch_errors(team_pages).groupBy("outcome").count().collect()
    retry = sum(r["count"] for r in triage if r["outcome"] == "retry")
    log.model("triage_fetch_errors", "success", sum(r["count"] for r in triage), started)

    started = _now()
    # The writer's plan has side effects: run it exactly once and keep its
    # result (one row per file written).
    written = checkpointed(landing.write_landing_files(pages.page_rows(team_pages, at), tables.landing, "_row_no"))
    files = written.count()
    log.model("extract_team_pages", "success" if retry == 0 else "success_with_retries", files, started)

    started = _now()
    landed_now = landing.list_landing_files(spark, tables.landing)
    rewritten = written.select("blob_name")
    current_listing = listing.join(rewritten, "blob_name", "left_anti").unionByName(landed_now.select(*listing.columns))
    store = ingest.LoadStore(tables.load_store, prior_raw=raw, prior_ledger=ledger)
    if full_refresh:
        outcome = ingest.run_full_refresh(spark, current_listing, store, at)
    else:
        outcome = ingest.run_ingest(spark, current_listing, store, at)
    log.model("ingest_new_files", "success", outcome.rows_loaded, started)

    transform_run(spark, store.raw(spark), tables.transform, current, at, run_ml, log=log, full_refresh=full_refresh)
    return log


def append_audit(outcomes: DataFrame, audit_root: str) -> None:
    """Append one run's outcomes to the audit table (partitioned by run)."""
    outcomes.write.mode("append").partitionBy("run_id").parquet(audit_root)
