"""Many small landing files are read by few tasks."""

from hoopline.sources.landing import list_landing_files


def test_small_files_share_tasks_and_all_are_listed(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    names = [f"{i}.csv" for i in range(8 * cores)]
    for name in names:
        (tmp_path / name).write_text(f"in {name}")
    # Splits of one byte: each file would be a task of its own.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")
    try:
        files = list_landing_files(spark, str(tmp_path))
        assert files.rdd.getNumPartitions() == 4 * cores
        assert {r.blob_name: r.content for r in files.collect()} == {f"landing/{n}": f"in {n}" for n in names}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
