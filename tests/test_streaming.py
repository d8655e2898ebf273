"""Streams equal their batch jobs, whatever the batches and arrival order,
and resume after a stop without loading anything twice."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from hoopline.functions.layout import raw_schema
from hoopline.operators import merge, ranking
from hoopline.plans import jobs
from hoopline.streaming import ingest_stream, leaders_stream, upsert_stream


def _split(df, column, parts, root):
    """Write ``df`` as ``parts`` Parquet files under ``root``, in reverse
    order of ``column`` (so later values arrive first)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(column).desc())))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{root}/part{p:02d}")
    return [f"{root}/part{p:02d}" for p in range(1, parts + 1)]


def _stream(spark, schema, path):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(path)


def test_ingest_stream_equals_batch_and_resumes(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.01"
    listing = spark.read.parquet(f"{data_dir}/landed_files.parquet")
    ledger = spark.read.parquet(f"{data_dir}/load_log.parquet")
    source = f"{workdir}/source"
    parts = _split(listing, "landed_at", 3, f"{workdir}/staging")
    table = ingest_stream.StreamLoadTable(f"{workdir}/table")
    # The first two files arrive, the stream stops; then the rest arrive.
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    ingest_stream.start_ingest_stream(_stream(spark, ingest_stream.LANDED_SCHEMA, source), table, ledger).awaitTermination()
    spark.read.parquet(parts[2]).write.mode("append").parquet(source)
    # A file already loaded, rewritten under the same name with other content.
    loaded = table.ledger(spark).select("blob_name").limit(1)
    rewritten = listing.join(loaded, "blob_name").withColumn("content", F.concat("content", F.lit("\n")))
    rewritten.write.mode("append").parquet(source)
    ingest_stream.start_ingest_stream(_stream(spark, ingest_stream.LANDED_SCHEMA, source), table, ledger).awaitTermination()
    got = table.raw(spark)
    expected = jobs.ingest_new_files(spark, data_dir)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert table.ledger(spark).count() == table.ledger(spark).select("blob_name").distinct().count()


def test_upsert_stream_equals_batch_merge(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{data_dir}/player_stats_raw.parquet")
    current = spark.read.parquet(f"{data_dir}/players_current.parquet")
    source = f"{workdir}/source"
    for p in _split(raw, "_load_timestamp", 4, f"{workdir}/staging"):
        spark.read.parquet(p).write.mode("append").parquet(source)
    table = upsert_stream.StreamUpsertTable(f"{workdir}/table")
    upsert_stream.start_upsert_stream(_stream(spark, raw_schema(), source), table).awaitTermination()
    got = table.current(spark, current).drop("_transform_timestamp")
    expected = jobs.players_incremental_merge(spark, data_dir).drop("_transform_timestamp")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    rejected = merge.merge_upsert(current, jobs.staged_players(spark, data_dir)).rejected_keys
    assert table.quarantine(spark).select("player_id").exceptAll(rejected).count() == 0


def test_leaders_stream_equals_batch_with_late_rows(spark, data_root, workdir):
    data_dir = f"{data_root}/odd"
    raw = spark.read.parquet(f"{data_dir}/player_stats_raw.parquet")
    source = f"{workdir}/source"
    for p in _split(raw, "_load_timestamp", 3, f"{workdir}/staging"):
        spark.read.parquet(p).write.mode("append").parquet(source)
    table = leaders_stream.StreamLeaderTable(f"{workdir}/table")
    leaders_stream.start_leaders_stream(_stream(spark, raw_schema(), source), table).awaitTermination()
    got = table.leaders(spark)
    expected = ranking.scoring_leaders(jobs.staged_players(spark, data_dir))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_upsert_and_leader_streams_resume_after_a_stop(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{data_dir}/player_stats_raw.parquet")
    current = spark.read.parquet(f"{data_dir}/players_current.parquet")
    parts = _split(raw, "_load_timestamp", 3, f"{workdir}/staging")
    source = f"{workdir}/source"
    upserts = upsert_stream.StreamUpsertTable(f"{workdir}/upserts")
    leaders = leaders_stream.StreamLeaderTable(f"{workdir}/leaders")

    def run_both():
        upsert_stream.start_upsert_stream(_stream(spark, raw_schema(), source), upserts).awaitTermination()
        leaders_stream.start_leaders_stream(_stream(spark, raw_schema(), source), leaders).awaitTermination()

    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    run_both()
    spark.read.parquet(parts[2]).write.mode("append").parquet(source)
    run_both()
    run_both()  # nothing new: no change
    got = upserts.current(spark, current).drop("_transform_timestamp")
    expected = jobs.players_incremental_merge(spark, data_dir).drop("_transform_timestamp")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    got_leaders = leaders.leaders(spark)
    expected_leaders = ranking.scoring_leaders(jobs.staged_players(spark, data_dir))
    assert got_leaders.exceptAll(expected_leaders).count() == 0 and expected_leaders.exceptAll(got_leaders).count() == 0


def test_ingest_stream_reads_landing_files_on_storage(spark, data_root, workdir):
    from hoopline.sources import landing, pages

    data_dir = f"{data_root}/sf0.01"
    team_pages = spark.read.parquet(f"{data_dir}/team_pages.parquet")
    rows = pages.page_rows(team_pages, "2026-10-01 00:00:00")
    root = f"{workdir}/landing"
    landing.write_landing_files(rows, root, "_row_no").collect()
    empty_ledger = spark.createDataFrame([], "blob_name string, uploaded_at timestamp")
    table = ingest_stream.StreamLoadTable(f"{workdir}/table")
    ingest_stream.start_ingest_stream(ingest_stream.landing_stream_from_files(spark, root), table, empty_ledger).awaitTermination()
    expected = landing.landed_rows(landing.list_landing_files(spark, root))
    got = table.raw(spark)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0
    names = {r.blob_name for r in table.ledger(spark).collect()}
    assert names == {r.blob_name for r in landing.list_landing_files(spark, root).collect()}
    assert all(n.startswith("landing/") for n in names)
    # Land the same team-seasons again: names already seen are not loaded twice.
    landing.write_landing_files(rows, root, "_row_no").collect()
    ingest_stream.start_ingest_stream(ingest_stream.landing_stream_from_files(spark, root), table, empty_ledger).awaitTermination()
    assert table.raw(spark).count() == expected.count()


def test_upsert_stream_compaction_keeps_the_result(spark, data_root, workdir):
    data_dir = f"{data_root}/odd"
    raw = spark.read.parquet(f"{data_dir}/player_stats_raw.parquet")
    current = spark.read.parquet(f"{data_dir}/players_current.parquet")
    source = f"{workdir}/source"
    for p in _split(raw, "_load_timestamp", 5, f"{workdir}/staging"):
        spark.read.parquet(p).write.mode("append").parquet(source)
    table = upsert_stream.StreamUpsertTable(f"{workdir}/table")
    upsert_stream.start_upsert_stream(_stream(spark, raw_schema(), source), table, compact_every=2).awaitTermination()
    from hoopline.sources.storage import committed_versions

    assert [v for v, _ in committed_versions(spark, table.snapshots_root)] == [2, 4]
    got = table.current(spark, current).drop("_transform_timestamp")
    expected = jobs.players_incremental_merge(spark, data_dir).drop("_transform_timestamp")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
