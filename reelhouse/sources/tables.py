"""Stored tables: dated snapshots, versioned tables, append logs and CSV export.

Parquet has no MERGE and no transactions, and overwriting a path from a plan
that reads it destroys the data. So tables that are replaced as a whole are
published as numbered versions: a reader takes the newest version whose write
finished (it has ``_SUCCESS``), and the previous version stays readable until
the new one is complete. Dated snapshots use dynamic partition overwrite, which
replaces only the dates being written.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6,})$")


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, the path itself and the JVM."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = file_system(spark, path)
    return bool(fs.exists(p))


def _complete_versions(spark: SparkSession, table: str) -> list[int]:
    fs, p, jvm = file_system(spark, table)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def _all_versions(spark: SparkSession, table: str) -> list[int]:
    fs, p, _ = file_system(spark, table)
    if not fs.exists(p):
        return []
    return sorted(int(m.group(1)) for s in fs.listStatus(p)
                  if (m := _VERSION.match(s.getPath().getName())))


def latest_version_path(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    versions = [v for v in _complete_versions(spark, table) if before is None or v < before]
    return f"{table.rstrip('/')}/v{versions[-1]:06d}" if versions else None


def read_latest(spark: SparkSession, table: str, schema: T.StructType | str | None = None,
                before: int | None = None) -> DataFrame:
    """Newest complete version of a versioned table, or the newest numbered below ``before``.

    Without any such version, an empty frame of ``schema`` when given, else an error.
    """
    path = latest_version_path(spark, table, before)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no complete version of table {table}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def publish_version(df: DataFrame, table: str) -> tuple[str, int]:
    """Write ``df`` as the next version of ``table``; return its path and row count.

    The new version becomes visible to :func:`read_latest` only once Spark's
    committer has written ``_SUCCESS``; a failed write leaves the previous
    version in place. Tables that must change together belong in a
    :class:`reelhouse.sources.warehouse.Warehouse`.
    """
    taken = _all_versions(df.sparkSession, table)
    nxt = (taken[-1] + 1) if taken else 1
    path = f"{table.rstrip('/')}/v{nxt:06d}"
    obs = Observation(f"publish_{nxt}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return path, int(obs.get["rows"])


class _Setting:
    """A session setting that lasts from the first of several steps side by side to the last, then is as before."""

    def __init__(self, name: str, value: Callable[[SparkSession], int]):
        self.name, self.value = name, value
        self.lock, self.steps, self.before = threading.Lock(), 0, None

    @contextmanager
    def __call__(self, spark: SparkSession) -> Iterator[None]:
        with self.lock:
            if not self.steps:
                self.before = spark.conf.get(self.name, None)
            self.steps += 1
            spark.conf.set(self.name, self.value(spark))
        try:
            yield
        finally:
            with self.lock:
                self.steps -= 1
                if not self.steps:
                    spark.conf.unset(self.name) if self.before is None else spark.conf.set(self.name, self.before)


# Each task may keep the files of several dates open. Otherwise Spark sorts all rows of a task by date first, in memory
# or on disk, even if they have only one.
_open_files = _Setting("spark.sql.maxConcurrentOutputFileWriters", lambda spark: 8)
# Files are read by several tasks for each core. With about one for each, the last task often runs alone.
small_reads = _Setting("spark.sql.files.minPartitionNum", lambda spark: 4 * spark.sparkContext.defaultParallelism)


def write_snapshot(df: DataFrame, path: str, date_col: str = "ingestion_date", dates: list | None = None) -> int:
    """Store rows partitioned by ``date_col``, replacing only the dates present.

    Other dates stay. Each of ``dates`` is replaced even if ``df`` has no rows for it,
    so that a rerun with an empty result leaves none of the old. Returns rows written.
    """
    obs, dates = Observation("snapshot"), dates or []
    with _open_files(df.sparkSession):
        (df.observe(obs, F.count(F.lit(1)).alias("rows"),
                    *(F.count_if(F.col(date_col) == F.lit(d)).alias(f"d{i}") for i, d in enumerate(dates)))
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(date_col)
           .parquet(path))
    for i, d in enumerate(dates):
        if not obs.get[f"d{i}"]:
            df.drop(date_col).limit(0).write.mode("overwrite").parquet(f"{path}/{date_col}={d}")
    return int(obs.get["rows"])


def write_append(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> int:
    """Append rows to a table (a log, or an explicit append-mode snapshot)."""
    obs = Observation("append")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return int(obs.get["rows"])


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None,
                  run_date=None, date_col: str = "ingestion_date") -> DataFrame:
    """Read a dated table, optionally one date (pruned to that partition).

    A table that does not exist yet gives an empty frame when ``schema`` is
    given; any other read error is raised.
    """
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(f"table not found: {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if run_date is not None:
        df = df.where(F.col(date_col) == F.lit(run_date))
    return df


def flatten_arrays(df: DataFrame) -> DataFrame:
    """Join every array column's elements with ',' (a NULL array gives '')."""
    return df.select(*[
        F.concat_ws(",", F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields])


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a CSV export with a header, replacing the previous one.

    Arrays are flattened; NULL and '' become empty fields; a field holding the
    separator, a quote or a line break is quoted with inner quotes doubled.
    The export is written even when empty. ``single_file`` gathers the rows in
    one task after the upstream plan has run in parallel.
    """
    out = flatten_arrays(df)
    if single_file:
        out = out.repartition(1)
    (out.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back by header name; empty fields are NULL."""
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", "true")
            .option("enforceSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
