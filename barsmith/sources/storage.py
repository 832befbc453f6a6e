"""Where jobs write: the shared work folder, dated snapshots and versioned tables.

All paths live under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Existence checks and listings go through the
Hadoop FileSystem of the session, so they work the same on local disk, HDFS or
an object store.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when it is not set."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{shared_work_dir(spark)}/barsmith/{label}/{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


# Dated snapshots: <root>/snapshot_date=yyyyMMdd/, written once, never replaced.

SNAPSHOT_PREFIX = "snapshot_date="


def snapshot_path(root: str, as_of: str) -> str:
    return f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{as_of}"


def snapshot_dates(spark: SparkSession, root: str) -> list[str]:
    """Dates of the committed snapshots under ``root``, oldest first."""
    out = []
    for name in list_children(spark, root):
        m = re.fullmatch(re.escape(SNAPSHOT_PREFIX) + r"(\d{8})", name)
        if m and is_committed(spark, snapshot_path(root, m.group(1))):
            out.append(m.group(1))
    return sorted(out)


def write_snapshot(df: DataFrame, root: str, as_of: str, fmt: str = "parquet",
                   if_exists: str = "skip", partition_by: str | None = None, **options) -> tuple[str, bool]:
    """Writes ``df`` as the snapshot dated ``as_of`` unless one is already committed.

    Returns the snapshot's path and whether this call wrote it. ``if_exists``
    'skip' keeps a committed snapshot and does no work; 'overwrite' replaces it.
    Other snapshots are never touched.
    """
    spark = df.sparkSession
    path = snapshot_path(root, as_of)
    if if_exists == "skip" and is_committed(spark, path):
        return path, False
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return path, True


def latest_snapshot_path(spark: SparkSession, root: str) -> str:
    """The committed snapshot with the greatest date; fails when there is none."""
    dates = snapshot_dates(spark, root)
    if not dates:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return snapshot_path(root, dates[-1])


# Versioned tables: <root>/version=N/, each a complete table; readers take the
# greatest committed version, writers add the next one and never overwrite the
# version they read.

VERSION_PREFIX = "version="


def table_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_children(spark, root):
        m = re.fullmatch(re.escape(VERSION_PREFIX) + r"(\d+)", name)
        if m and is_committed(spark, f"{root.rstrip('/')}/{name}"):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def current_version_path(spark: SparkSession, root: str) -> str | None:
    versions = table_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def next_version_path(spark: SparkSession, root: str) -> str:
    versions = table_versions(spark, root)
    return version_path(root, (versions[-1] + 1) if versions else 0)


def scan_latest_snapshot(spark: SparkSession, root: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Reads only the committed snapshot with the greatest date under ``root``; fails when there is none."""
    reader = spark.read.schema(schema).format(fmt).options(**options)
    return reader.load(latest_snapshot_path(spark, root))


def scan_snapshots(spark: SparkSession, root: str, schema=None, fmt: str = "parquet", glob: str | None = None,
                   since: str | None = None, until: str | None = None, **options) -> DataFrame:
    """Reads every finished snapshot under ``root`` with its ``snapshot_date`` (a DATE) and source file name.

    Snapshots that were never finished are left out, and so are those before ``since``
    or after ``until`` (``yyyyMMdd``, inclusive); no file of theirs is opened. Without a
    ``schema`` the columns of all snapshots are put together: one that later snapshots
    added is NULL in earlier ones. ``glob`` keeps only files whose names match it.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    dates = [d for d in snapshot_dates(spark, root) if (since or d) <= d <= (until or d)]
    if not dates:
        raise FileNotFoundError(f"no finished snapshot under {root} between {since} and {until}")
    reader = spark.read.format(fmt).options(**options).option("basePath", root)
    if schema is None:
        reader = reader.option("mergeSchema", True)
    else:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("snapshot_date", T.StringType())]))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load([snapshot_path(root, d) for d in dates])
    return (df.withColumn("snapshot_date", F.to_date(F.col("snapshot_date").cast("string"), "yyyyMMdd"))
            .withColumn("source_file", F.col("_metadata.file_name")))
