"""Merged batch logs of streams give what the single batches give."""

import os
from dataclasses import replace

from hoopline.streaming import files_to_players, ingest_stream
from hoopline.streaming.batch_log import BatchLog


def write(spark, root, batch, numbers):
    spark.createDataFrame([(n,) for n in numbers], "n long").write.parquet(f"{root}/b{batch:012d}-x")


def test_readers_open_few_folders(spark, workdir):
    log = BatchLog(f"{workdir}/log", f"{workdir}/log", lambda rows: rows.coalesce(1), every=2)
    assert log.read(spark) is None
    opened = []
    for batch in range(7):
        write(spark, log.root, batch, [batch, 100])
        log.merge_through(spark, batch)
        log.merge_through(spark, batch)  # as a replayed batch does
        opened.append(len(log.folders(spark)))
        assert sorted(r.n for r in log.read(spark).collect()) == [*range(batch + 1), *[100] * (batch + 1)]
    assert opened == [1, 1, 2, 1, 2, 2, 3]
    # A merge that never finished, and a batch that never did.
    os.makedirs(f"{log.merged_root}/m{0:012d}-{6:012d}-stopped")
    os.makedirs(f"{log.root}/b{7:012d}-stopped")
    assert log.read(spark).count() == 14


def test_player_stream_with_merged_logs(spark, data_root, workdir):
    data = f"{data_root}/sf0.001"
    listing, ledger, start = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("landed_files", "load_log", "players_current"))
    listing.repartition(5, "blob_name").sortWithinPartitions("landed_at").write.parquet(f"{workdir}/source")
    found = []
    for every in (2, 1000):
        table = files_to_players.StreamPlayerTable(f"{workdir}/every{every}")
        table.ledger_log, table.players_log = (replace(log, every=every) for log in (table.ledger_log, table.players_log))
        stream = spark.readStream.schema(ingest_stream.LANDED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/source")
        files_to_players.start_player_stream(stream, table, ledger).awaitTermination()
        # The stamp is the time of the run.
        found.append([table.ledger(spark).select("blob_name"), table.current(spark, start).drop("_transform_timestamp")])
        folders = len(table.players_log.folders(spark))
        batches = len(os.listdir(table.players_root))
        assert folders == batches if every == 1000 else folders < batches
    for merged, single in zip(*found):
        assert merged.count() > 0 and merged.exceptAll(single).isEmpty() and single.exceptAll(merged).isEmpty()
