"""Reading and writing the job's tables.

Tables are Parquet directories. A table that a job replaces (base, staged,
the current player table, a stream's leader table) is kept as a series of
version directories ``v00000001-<tag>``, ``v00000002-<tag>``...; a version
counts once Spark's ``_SUCCESS`` marker is in it, and readers take the
newest. Writing never deletes or rewrites an existing directory: a stopped
write leaves an uncommitted directory that readers ignore, and a replay
writes a new one. This is a single-writer convention, not a table format:
each new version is a full rewrite. On a catalog with row-level operations
use ``DataFrame.mergeInto``.

Working folders for runs live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION_PREFIX = "v"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Stream the files of table ``name`` in ``data_dir`` as they appear.

    The table is a folder of part files or a single file.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    fs, p = _jvm_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return spark.readStream.schema(schema).parquet(path)
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{name}.parquet")
        .parquet(data_dir.rstrip("/"))
    )


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give a Python-heavy step (HTML or CSV parsing) one partition per core.

    Only when the input has fewer partitions than the cluster has cores (a
    small table in one Parquet row group): then a round-robin shuffle of it
    is cheaper than leaving cores idle. Large inputs are already split and
    pass through without a shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect): leave the input as is.
        return df
    return df.repartition(cores) if partitions < cores else df


def in_fewer_tasks(small_files: DataFrame, merged: int = 16, per_core: int = 4) -> DataFrame:
    """Read a folder of small files in fewer tasks, without a shuffle.

    Spark counts a file as 4 MB at least, so a task gets about 32 files however
    small they are, and each later write leaves a tiny part file per task. Up to
    ``merged`` tasks become one, while ``per_core`` remain for each core.
    """
    try:
        cores = small_files.sparkSession.sparkContext.defaultParallelism
        partitions = small_files.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect): leave the tasks as they are.
        return small_files
    fewer = max(per_core * cores, -(-partitions // merged))
    return small_files.coalesce(fewer) if fewer < partitions else small_files


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if missing)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the session; when the session names none, one is set under the
    SQL warehouse folder, which a cluster keeps on shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared checkpoint folder,
    with its lineage cut (so a lost executor recomputes from the saved
    files, not from the sources)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, on shared storage."""
    return f"{shared_root(spark)}/hoopline/{name}-{uuid.uuid4().hex[:12]}"


def _version_of(name: str) -> int | None:
    head = name.split("-", 1)[0]
    if head.startswith(_VERSION_PREFIX) and head[1:].isdigit():
        return int(head[1:])
    return None


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, directory) of every committed version, oldest first."""
    found = []
    for child in list_children(spark, root):
        v = _version_of(child)
        if v is not None and path_exists(spark, f"{root}/{child}/_SUCCESS"):
            found.append((v, child))
    return sorted(found)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root}/{versions[-1][1]}" if versions else None


def read_latest(
    spark: SparkSession, root: str, schema: T.StructType | None = None
) -> DataFrame | None:
    """Newest committed version of a versioned table, or ``None``.

    With ``schema`` given, a missing table reads as an empty typed table.
    """
    path = latest_version_path(spark, root)
    if path is None:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def write_version(
    df: DataFrame, root: str, version: int | None = None, partition_by: list[str] | None = None, tag: str = ""
) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its path.

    Without ``version`` the next number is taken. A stream passes its batch
    id, so a replayed batch writes the same version number again (in a new
    directory) and readers see identical rows. ``tag`` becomes part of the
    directory's name.
    """
    spark = df.sparkSession
    if version is None:
        existing = committed_versions(spark, root)
        version = (existing[-1][0] + 1) if existing else 1
    path = f"{root}/{_VERSION_PREFIX}{version:08d}-{tag}{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def batch_name(batch_id: int) -> str:
    """A new folder name for micro-batch ``batch_id`` of a stream's output."""
    return f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/{batch_name(batch_id)}"


def committed_batch_folders(spark: SparkSession, root: str, batch_id: int | None = None) -> list[str]:
    """Committed (``_SUCCESS``) batch folders under ``root``, oldest first;
    only those of ``batch_id`` when given."""
    prefix = "b" if batch_id is None else f"b{batch_id:012d}-"
    return [
        f"{root}/{c}"
        for c in sorted(list_children(spark, root))
        if c.startswith(prefix) and path_exists(spark, f"{root}/{c}/_SUCCESS")
    ]


#: Hadoop's names of file systems, by what PyArrow calls them.
_WORKER_SCHEMES = {"file": "file", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs", "viewfs": "viewfs", "abfs": "abfs", "abfss": "abfss"}


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark resolves it to."""
    fs, p = _jvm_path(spark, path)
    return fs.makeQualified(p).toString()


def worker_file_system(address: str):
    """PyArrow's file system for a full address, and the path in it.

    For tasks that write files under names of their own, which Spark's writers
    cannot. Raises ``ValueError`` for an address without a known scheme, so
    that nothing lands on a worker's own disk by mistake.
    """
    from pyarrow import fs

    scheme, colon, rest = address.partition(":")
    if not colon or scheme not in _WORKER_SCHEMES:
        raise ValueError(f"not an address that workers can write to: {address}")
    rest = "/" + rest.lstrip("/") if scheme == "file" else rest.removeprefix("//")
    return fs.FileSystem.from_uri(f"{_WORKER_SCHEMES[scheme]}://{rest}")
