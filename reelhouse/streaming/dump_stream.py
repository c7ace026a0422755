"""Structured Streaming jobs over delivered dump lines.

Dump lines land as Parquet files in a landing folder, in landing order. Four
jobs consume them, each with its own checkpoint so a stopped job restarts
where it left off:

* ``start_ratings_bronze`` appends each rating line that loads (kind 'ok') to
  a bronze table once, on its first delivery; re-delivered lines are dropped.
* ``start_daily_line_counts`` counts first-delivered data lines per file and
  dump day, split into on-time and late arrivals, and rejected lines.
* ``start_latest_rating`` keeps, per title, the valid rating line of the
  newest dump day (then the largest file and line) in one table, whatever the
  order in which lines land.
* ``start_movie_popularity`` keeps the score of every movie, whichever of its
  title and rating lines comes first.

Every micro-batch of the first two writes its output into partitions tagged with
its batch id using dynamic partition overwrite, so a batch replayed after a failure
replaces its own earlier attempt instead of adding to it: outputs are exactly
once. Earlier deliveries are looked up only in the dump days present in the
batch, so the lookup reads a few date partitions, not the whole table.

The last two keep the newest lines of each title in a bucketed table and read their results
from it. A batch is first reduced to one row for each title, and these are merged into the table
together with the batch's number, which keeps a replayed batch out. Spark's state store would
write several files for each batch and shuffle partition, however few lines a batch has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.scalars import log_weighted_score, parse_double, parse_int
from reelhouse.plans.dumps import LINE_KEY, classify
from reelhouse.schemas import MARKER
from reelhouse.sources.tables import path_exists
from reelhouse.sources.warehouse import Warehouse

DUMP_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("dump_date", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DATA_KINDS = ("ok", "short", "long", "empty")


def read_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered lines from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(DUMP_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


def _earliest_per_line(batch: DataFrame, *values: str) -> DataFrame:
    """Within one batch, the columns ``values`` of the earliest landed delivery of each line position."""
    first = F.min(F.struct("landed_at", "line_id", *(v for v in values if v != "landed_at")))
    return batch.groupBy(*LINE_KEY).agg(first.alias("f")).select(*LINE_KEY, *(f"f.{v}" for v in values))


SEEN_SCHEMA = "file_name string, line_no long, landed_at timestamp_ntz, dataset string, kind string, fields array<string>, dump_date date, batch_id long"


def _stored(spark: SparkSession, table: str) -> DataFrame:
    """First deliveries of all batches so far; none before the first batch."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], SEEN_SCHEMA)
    return spark.read.schema(SEEN_SCHEMA).parquet(table)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("dump_date", "batch_id").parquet(table))


def _store_first_deliveries(batch: DataFrame, table: str, batch_id: int, *values: str) -> DataFrame:
    """Remembers the lines of this batch that no earlier batch delivered, of any kind, with the columns ``values``, and returns them."""
    spark = batch.sparkSession
    earliest = _earliest_per_line(classify(batch), *values)
    # Keys of lines compress so well that they pass for a small table; a merge join never sends them all to every executor.
    earlier = _stored(spark, table).where(F.col("batch_id") < batch_id).join(
        batch.select("dump_date").distinct(), "dump_date", "left_semi").select(*LINE_KEY).hint("merge")
    _write_batch(earliest.join(earlier, LINE_KEY, "left_anti").select(*LINE_KEY, *values), table, batch_id)
    return _stored(spark, table).where(F.col("batch_id") == batch_id)


# ---------------------------------------------------------------- bronze ingest

def ratings_bronze_batch(batch: DataFrame, batch_id: int, bronze_table: str) -> None:
    """Add this batch's first-delivered rating lines to bronze, those that do not load too:
    a later delivery of such a line is a repeat."""
    _store_first_deliveries(batch.where(F.col("dataset") == "title.ratings"), bronze_table, batch_id,
                            "landed_at", "dataset", "kind", "fields")


def start_ratings_bronze(lines: DataFrame, bronze_table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: ratings_bronze_batch(df, bid, bronze_table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ratings_bronze_table(spark: SparkSession, bronze_table: str) -> DataFrame:
    """The bronze rating rows: one per first-delivered loadable line."""
    return _stored(spark, bronze_table).where(F.col("kind") == "ok").select(
        "file_name", "dump_date", "line_no", F.get("fields", 0).alias("tconst"), F.get("fields", 1).alias("averageRating"),
        F.get("fields", 2).alias("numVotes"), "landed_at")


# ---------------------------------------------------------------- line count monitor

def daily_line_counts_batch(batch: DataFrame, batch_id: int, seen_table: str, counts_table: str,
                            late_after_days: int = 2) -> None:
    """Record this batch's first deliveries, without their text, and their per-file count deltas."""
    fresh = _store_first_deliveries(batch, seen_table, batch_id, "landed_at", "kind").where(F.col("kind").isin(*DATA_KINDS))
    on_time = F.col("landed_at") < F.date_add("dump_date", late_after_days).cast("timestamp_ntz")
    deltas = fresh.groupBy("file_name", "dump_date").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(on_time).alias("on_time"),
        F.count_if(~on_time).alias("late"),
        F.count_if(F.col("kind") != "ok").alias("rejected"))
    _write_batch(deltas, counts_table, batch_id)


def start_daily_line_counts(lines: DataFrame, seen_table: str, counts_table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: daily_line_counts_batch(df, bid, seen_table, counts_table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_line_counts_table(spark: SparkSession, counts_table: str) -> DataFrame:
    """Current counts per file and dump day: the sum of all batch deltas."""
    counts = "file_name string, data_lines long, on_time long, late long, rejected long, dump_date date, batch_id long"
    return (spark.read.schema(counts).parquet(counts_table).groupBy("file_name", "dump_date")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("data_lines", "on_time", "late", "rejected")]))


# ---------------------------------------------------------------- latest rating per title

RATING_SCHEMA = "tconst string, average_rating double, num_votes int, dump_date date, file_name string, line_no long"
POPULARITY_SCHEMA = "movie_id string, title string, year int, average_rating double, num_votes int, popularity_score double"


def first_delivery() -> list[Column]:
    """Columns that are largest for the first of several deliveries of a line."""
    return [F.expr("timestampdiff(MICROSECOND, landed_at, TIMESTAMP_NTZ'9999-01-01 00:00:00')").alias("first"), (-F.col("line_id")).alias("id")]


def newest_lines(lines: DataFrame, *by: str) -> DataFrame:
    """Per title (``tconst``), and ``by`` further columns, its newest ``title`` line and its newest valid ``rating`` line, of
    the latest dump day, then the largest file and line; NULL where there is none yet. Works on a stream as well as a batch.

    A rating is valid if it is a number from 0 to 10 and its votes are a
    non-negative 32-bit integer (outer spaces allowed).
    """
    text = lambda i: F.get("fields", F.lit(i))
    rating, votes = parse_double(text(1), strip_spaces=True), parse_int(text(2), strip_spaces=True)
    place = ["dump_date", "file_name", "line_no", *first_delivery()]
    is_title = F.col("dataset") == "title.basics"
    valid = (F.col("dataset") == "title.ratings") & rating.between(0, 10) & (votes >= 0)
    title = F.struct(*place, text(1).alias("type"), text(2).alias("title"), text(5).alias("year"), text(8).alias("genres"))
    rated = F.struct(*place, rating.alias("average_rating"), votes.alias("num_votes"))
    return (classify(lines).where((F.col("kind") == "ok") & F.col("dataset").isin("title.basics", "title.ratings"))
            .groupBy(text(0).alias("tconst"), *by).agg(F.max(F.when(is_title, title)).alias("title"), F.max(F.when(valid, rated)).alias("rating")))


def scored_titles(newest: DataFrame, *others: str | Column) -> DataFrame:
    """Score of each title, and ``current``: whether it has both lines and is a movie since 2000 by its newest title line.

    ``others`` are further columns to keep.
    """
    year = parse_int("title.year", strip_spaces=True)
    current = (F.col("title.type") == "movie") & (year >= 2000) & F.col("rating").isNotNull()
    return newest.select(
        F.col("tconst").alias("movie_id"), F.nullif(F.col("title.title"), F.lit(MARKER)).alias("title"), year.alias("year"),
        "rating.average_rating", "rating.num_votes", log_weighted_score("rating.average_rating", "rating.num_votes").alias("popularity_score"),
        F.coalesce(current, F.lit(False)).alias("current"), *others)


def latest_ratings(newest: DataFrame) -> DataFrame:
    """Latest valid rating of each title, and ``current``: whether it has one."""
    return newest.select("tconst", *(f"rating.{c}" for c in ("average_rating", "num_votes", "dump_date", "file_name", "line_no")),
                         F.col("rating").isNotNull().alias("current"))


def merge_newest(batch: DataFrame, number: int, house: Warehouse, checkpoint: str) -> None:
    """Take the lines of a batch into the newest lines of each title; once for each batch."""
    done = house.record().get("stream", [checkpoint, -1])
    if done[0] == checkpoint and done[1] >= number:
        return
    newest = newest_lines(batch)

    def combine(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy("tconst").agg(F.max("title").alias("title"), F.max("rating").alias("rating"))

    with house.begin(f"batch {number}") as run:
        run.merge("newest", newest, ["tconst"], combine, house.spark.createDataFrame([], newest.schema))
        run.changes = {"runs": {}, "stream": [checkpoint, number]}


def _start_table(lines: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep the newest lines of every title in ``table``."""
    house = Warehouse(lines.sparkSession, table)
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: merge_newest(df, bid, house, checkpoint)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, table: str, make: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """The current ones of the rows that ``make`` gives for the newest lines; empty before the first batch."""
    house = Warehouse(spark, table)
    if not house.record()["number"]:
        return spark.createDataFrame([], schema)
    return make(house.read("newest")).where("current").drop("current")


def start_latest_rating(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest valid rating of every title in ``table``."""
    return _start_table(lines.where(F.col("dataset") == "title.ratings"), table, checkpoint, available_now)


def latest_rating_table(spark: SparkSession, table: str) -> DataFrame:
    """Current latest rating per title."""
    return current_table(spark, table, latest_ratings, RATING_SCHEMA)


def start_movie_popularity(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the score of every movie since 2000 current in ``table``."""
    return _start_table(lines, table, checkpoint, available_now)


def movie_popularity_table(spark: SparkSession, table: str) -> DataFrame:
    """Current scores of all movies."""
    return current_table(spark, table, scored_titles, POPULARITY_SCHEMA)
