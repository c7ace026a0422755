"""Delivered dump lines: parsing, quarantine, file reconciliation, day-over-day changes.

Every raw line of a dump file arrives as one row with its dataset, file, dump
day, landing time and position. Lines are classified against their dataset's
header and column count; a re-delivered line (same file, day and position,
landed later) is flagged so it is counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.schemas import DATASET_TABLES, MARKER, RAW_COLUMNS, dataset_header
from reelhouse.session import new_run_dir
from reelhouse.sources.raw import read_table
from reelhouse.sources.tables import read_snapshot, write_snapshot

LINE_KEY = ["file_name", "dump_date", "line_no"]


def _by_dataset(values: dict[str, object]) -> Column:
    expr = None
    for ds, v in values.items():
        cond = F.col("dataset") == F.lit(ds)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def header_of_dataset() -> Column:
    """The header line of the row's dataset (NULL for an unknown dataset)."""
    return _by_dataset({ds: dataset_header(ds) for ds in DATASET_TABLES})


def columns_of_dataset() -> Column:
    """The column count of the row's dataset."""
    return _by_dataset({ds: len(RAW_COLUMNS[t]) for ds, t in DATASET_TABLES.items()})


def strip_one_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def classify(lines: DataFrame) -> DataFrame:
    """Per line: kind, field count and fields (empty values become the marker),
    without the re-delivery flag. Works on a stream as well as a batch."""
    text = strip_one_cr(F.col("line"))
    parts = F.split(text, "\t", -1)
    ncols = columns_of_dataset()
    kind = (F.when(text == header_of_dataset(), F.lit("header"))
            .when(text == "", F.lit("empty"))
            .when(F.size(parts) == ncols, F.lit("ok"))
            .when(F.size(parts) < ncols, F.lit("short"))
            .otherwise(F.lit("long")))
    fields = F.when(kind.isin("ok", "short", "long"),
                    F.transform(parts, lambda x: F.when(x == "", F.lit(MARKER)).otherwise(x)))
    count = F.when(text == "", F.lit(0)).otherwise(F.size(parts)).cast("int")
    return lines.select("*", kind.alias("kind"), count.alias("field_count"), fields.alias("fields"))


def flag_repeats(classified: DataFrame) -> DataFrame:
    """Add ``repeat``: an earlier-landed row (then smaller line id) has the same
    file, day and line number."""
    w = Window.partitionBy(*LINE_KEY).orderBy(F.col("landed_at").asc(), F.col("line_id").asc())
    return classified.withColumn("repeat", F.row_number().over(w) > 1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per delivered line with its classification and re-delivery flag."""
    return flag_repeats(classify(lines)).select(
        "line_id", "dataset", "file_name", "dump_date", "line_no", "kind", "field_count", "fields", "repeat")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Classified first deliveries, keeping the raw line and landing time."""
    return flag_repeats(classify(lines)).where(~F.col("repeat")).drop("repeat")


def quarantine(lines: DataFrame) -> DataFrame:
    """First deliveries that cannot load: wrong field count, empty, or a header
    repeated below line 1. The raw line is kept exactly as delivered."""
    parsed = first_deliveries(lines)
    bad = parsed.where(F.col("kind").isin("short", "long", "empty")
                       | ((F.col("kind") == "header") & (F.col("line_no") > 1)))
    reason = F.when(F.col("kind") == "header", F.lit("header_repeat")).otherwise(F.col("kind"))
    return bad.select("line_id", "file_name", "dump_date", "line_no", reason.alias("reason"), "line")


def loadable_rows(lines: DataFrame, dataset: str) -> DataFrame:
    """First-delivered data lines of ``dataset`` with the expected field count,
    as rows of the matching raw table plus their line key."""
    cols = RAW_COLUMNS[DATASET_TABLES[dataset]]
    ok = first_deliveries(lines).where((F.col("dataset") == dataset) & (F.col("kind") == "ok"))
    return ok.select(*LINE_KEY, *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(cols)], "landed_at")


def reconcile_files(lines: DataFrame) -> DataFrame:
    """Per file and dump day: deliveries, distinct and missing positions,
    re-deliveries, header presence, last landing and completeness.

    Lines are first combined per position, so the per-file step sees one row
    per line number whatever the number of re-deliveries.
    """
    is_header = (F.col("line_no") == 1) & (strip_one_cr(F.col("line")) == header_of_dataset())
    per_line = lines.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("last"), F.max(is_header).alias("hdr"))
    g = per_line.groupBy("file_name", "dump_date").agg(
        F.sum("n").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.max("line_no").alias("max_line_no"),
        F.count_if(F.col("line_no") >= 1).alias("in_range"),
        F.coalesce(F.max("hdr"), F.lit(False)).alias("has_header"),
        F.max("last").alias("last_landed_at"))
    missing = F.greatest(F.col("max_line_no") - F.col("in_range"), F.lit(0))
    return g.select(
        "file_name", "dump_date", F.col("delivered").cast("bigint"), "distinct_lines",
        (F.col("delivered") - F.col("distinct_lines")).cast("bigint").alias("redelivered"),
        "max_line_no", missing.cast("bigint").alias("missing_lines"), "has_header", "last_landed_at",
        (F.col("has_header") & (missing == 0)).alias("complete"))


def latest_rating_lines(lines: DataFrame) -> DataFrame:
    """Per title id and dump day, the rating line with the largest (file, line)."""
    rows = loadable_rows(lines, "title.ratings")
    best = F.max(F.struct("file_name", "line_no", "averageRating", "numVotes"))
    return rows.groupBy("tconst", "dump_date").agg(best.alias("b")).select(
        "tconst", "dump_date", F.col("b.averageRating").alias("rating"), F.col("b.numVotes").alias("votes"))


def rating_day_over_day(lines: DataFrame) -> DataFrame:
    """Titles whose delivered rating or vote text changed from the previous day."""
    day = latest_rating_lines(lines)
    prev = day.select("tconst", F.date_add("dump_date", 1).alias("dump_date"),
                      F.col("rating").alias("prev_rating"), F.col("votes").alias("prev_votes"))
    j = day.join(prev, ["tconst", "dump_date"], "inner")
    return j.where((F.col("rating") != F.col("prev_rating")) | (F.col("votes") != F.col("prev_votes"))).select(
        "tconst", "dump_date", "prev_rating", "rating", "prev_votes", "votes")


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_lines")


def parse_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered line, classified, with its re-delivery flag."""
    return parse_lines(_lines(spark, root))


def quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Write loadable rows per dataset and the quarantine beside them; return the quarantine."""
    lines = _lines(spark, root)
    base = new_run_dir(spark, "dump_load")
    for ds, table in DATASET_TABLES.items():
        write_snapshot(loadable_rows(lines, ds), f"{base}/loaded/{table}", date_col="dump_date")
    q = quarantine(lines)
    write_snapshot(q, f"{base}/quarantine", date_col="dump_date")
    return read_snapshot(spark, f"{base}/quarantine", schema=q.schema).select(*q.columns)


def reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of each delivered dump file and day."""
    return reconcile_files(_lines(spark, root))


def rating_day_over_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose delivered rating or votes changed from the day before."""
    return rating_day_over_day(_lines(spark, root))
