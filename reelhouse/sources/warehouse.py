"""A warehouse whose tables change together: each run publishes all its tables with one commit record.

Parquet has no transactions. So a run writes its rows into new folders that nobody reads yet,
and then adds one small numbered file under ``_commits`` that names the folders of every table.
That file appears as a whole or not at all, and readers go by the newest one: whatever moment a
run fails at, all tables stay as the last complete run left them, and earlier runs stay readable
through their own records.

Tables that are merged by key are kept in buckets of hashed keys, each in a folder of its own.
A merge writes only the buckets that hold one of its keys; the record takes over the others.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.merge import check_unique_keys
from reelhouse.sources.tables import file_system

_RECORD = re.compile(r"^(\d+)(\.json)?$")
RECORDS_PER_FOLDER = 1000
_NOTHING = {"number": 0, "run": None, "tables": {}, "runs": {}}


def together(*steps: Callable[[], object]) -> list:
    """Results of independent steps whose Spark jobs run side by side, so that small ones fill the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


class Warehouse:
    """The tables under ``root`` and the records of the runs that published them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str):
        return file_system(self.spark, f"{self.root}/{name}")

    def _numbers(self, folder: str) -> list[int]:
        """Numbers of the records, or of their folders, in ``folder``, newest first."""
        fs, path, _ = self._path(folder)
        found = [_RECORD.match(s.getPath().getName()) for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted((int(m[1]) for m in found if m), reverse=True)

    def _newest(self) -> int:
        for group in self._numbers("_commits"):
            for number in self._numbers(f"_commits/{group:09d}"):
                return number
        return 0

    def record(self, number: int | None = None) -> dict:
        """The newest commit record, or the one with ``number`` (0: before the first run)."""
        number = self._newest() if number is None else number
        if number == 0:
            return _NOTHING
        fs, path, jvm = self._path(self._file(number))
        stream = fs.open(path)
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    @staticmethod
    def _file(number: int) -> str:
        return f"_commits/{number // RECORDS_PER_FOLDER:09d}/{number:012d}.json"

    def add_record(self, record: dict) -> dict:
        """Publish ``record`` under the number after its own; an error if another run was faster."""
        record = {**record, "number": record["number"] + 1}
        fs, target, jvm = self._path(self._file(record["number"]))
        draft = self._path(f"{self._file(record['number'])}-{uuid.uuid4().hex}")[1]
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(record).encode()))
        stream.close()
        sc = self.spark.sparkContext
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
        # Without options a rename never replaces a file.
        context.rename(fs.makeQualified(draft), fs.makeQualified(target),
                       sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        return record

    def rows(self, record: dict, table: str, buckets: Sequence[str] | None = None) -> DataFrame:
        """Rows of a table as ``record`` names them, optionally of some buckets only."""
        entry = record["tables"].get(table)
        if entry is None:
            raise FileNotFoundError(f"no run has published the table {table}")
        schema = T.StructType.fromJson(entry["schema"])
        folders = [f"{self.root}/{p['folder']}" for key, p in entry["parts"].items() if buckets is None or key in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, table: str, number: int | None = None) -> DataFrame:
        """A table as the newest run left it, or as the run with the record ``number`` did."""
        return self.rows(self.record(number), table)

    def begin(self, name: str) -> Run:
        """A run that starts from the newest record."""
        return Run(self, name, self.record())


class Run:
    """New versions of tables, shown together by :meth:`commit`.

    As a context manager it commits at the end; after an error it removes the folders
    that it wrote, and the warehouse stays as it was. If the commit itself fails they stay,
    as its record may have arrived after all.
    """

    def __init__(self, house: Warehouse, name: str, start: dict):
        self.house, self.name, self.start = house, name, start
        self.tables = dict(start["tables"])
        self.key = f"{start['number'] + 1:06d}-{uuid.uuid4().hex[:8]}"
        self.written: list[str] = []
        self.changes: dict = {}  # further entries of the commit record

    def __enter__(self) -> Run:
        return self

    def __exit__(self, kind, error, trace) -> None:
        if error is None:
            self.commit()
        else:
            self.discard()

    def _write(self, df: DataFrame, folder: str, by: str | None = None) -> None:
        self.written.append(folder)
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(by) if by else writer).parquet(f"{self.house.root}/{folder}")

    def _stored(self, folder: str) -> DataFrame:
        return self.house.spark.read.parquet(f"{self.house.root}/{folder}")

    def read(self, table: str) -> DataFrame:
        """A table as this run has it so far."""
        return self.house.rows({"tables": self.tables}, table)

    def size(self, table: str) -> int:
        return sum(p["rows"] for p in self.tables[table]["parts"].values())

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the whole table and return it as stored."""
        self.tables.pop(table, None)
        self.append(table, df)
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> int:
        """Add rows to a table and return their number. Each run's rows are a part of their own."""
        folder = f"{table}/{self.key}-{len(self.written)}"
        seen = Observation()
        self._write(df.observe(seen, F.count(F.lit(1)).alias("rows")), folder)
        rows = seen.get["rows"]
        entry = self.tables.get(table, {"schema": df.schema.jsonValue(), "parts": {}})
        self.tables[table] = {**entry, "parts": {**entry["parts"], folder: {"folder": folder, "rows": rows, "run": self.name}}}
        return rows

    def merge(self, table: str, source: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame, DataFrame], DataFrame],
              initial: DataFrame | None = None, buckets: int = 16, null_keys: bool = False, whole: bool = False) -> DataFrame:
        """Merge ``source``, which holds each key once, into a table and return the table.

        ``combine`` gets the stored rows of the buckets that hold one of the source's keys, and the source; its
        result takes their place. ``initial`` are the stored rows if no run has published the table yet.
        ``buckets`` holds for a new table: enough of them for one to be a small part of the table.
        With ``whole``, ``combine`` gets all stored rows, as it must to delete some.
        """
        entry = self.tables.get(table)
        buckets = entry["buckets"] if entry else buckets
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
        folder = f"{table}/{self.key}"
        self._write(source, f"{folder}-source")
        source = self._stored(f"{folder}-source")
        copies = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select("n", bucket.alias("bucket"), F.greatest(
            *[F.col(k).isNull() for k in keys], F.lit(False)).alias("null")).groupBy("bucket").agg(F.max("n").alias("n"), F.max("null").alias("null"))
        found = copies.collect()  # one row for each bucket at most
        if any(r["n"] > 1 or r["null"] and not null_keys for r in found):
            check_unique_keys(source, keys, allow_null=null_keys)
        touched = [str(r["bucket"]) for r in found] if entry else []
        if entry and whole:
            touched = sorted({*touched, *entry["parts"]})
        if entry and not touched:
            return self.read(table)
        stored = self.house.rows({"tables": self.tables}, table, touched) if entry else initial
        merged = combine(stored, source)
        # Evens out the files of a bucket: a large one is spread over several tasks.
        self._write(merged.withColumn("_bucket", bucket).hint("rebalance", F.col("_bucket")), folder, "_bucket")
        sizes = self._stored(folder).groupBy("_bucket").count().collect() if self._has_rows(folder) else []
        parts = {k: p for k, p in (entry["parts"] if entry else {}).items() if k not in touched}
        parts |= {str(r["_bucket"]): {"folder": f"{folder}/_bucket={r['_bucket']}", "rows": r["count"]} for r in sizes}
        self.tables[table] = {"schema": merged.schema.jsonValue(), "buckets": buckets, "parts": parts}
        self._remove(f"{folder}-source")
        return self.read(table)

    def _has_rows(self, folder: str) -> bool:
        fs, path, _ = self.house._path(folder)
        return any(s.isDirectory() for s in fs.listStatus(path))

    def commit(self) -> dict:
        """Show the tables of this run to all readers at once."""
        runs = {**self.start["runs"], self.name: self.start["number"] + 1}
        return self.house.add_record({**self.start, "run": self.name, "tables": self.tables, "runs": runs, **self.changes})

    def _remove(self, folder: str) -> None:
        fs, path, _ = self.house._path(folder)
        fs.delete(path, True)
        self.written.remove(folder)

    def discard(self) -> None:
        """Remove the folders that this run wrote."""
        for folder in list(self.written):
            self._remove(folder)
