"""Daily alerts on load errors: which keys each dump day rejects anew, and which it no longer rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.clean import overlong_columns
from reelhouse.plans import dumps, strict
from reelhouse.schemas import DATASET_TABLES, RAW_COLUMNS, STRICT_WIDTHS
from reelhouse.sources.raw import read_table

MESSAGES = (strict.MSG_DUPLICATE, strict.MSG_INVALID_MOVIE, strict.MSG_INVALID_RATING, strict.MSG_ORPHAN)
DAY_LENGTH = len("2027-01-01")


def rejects_by_day(lines: DataFrame) -> DataFrame:
    """Rejects (``dump_date``, ``error_desc``, ``key``) that a strict load of each dump day logs.

    Ids carry their day in front, so that one pass checks all days, and no row meets one of another day.
    """
    def raw_table(dataset: str, table: str) -> DataFrame:
        columns = RAW_COLUMNS[table]
        rows = dumps.loadable_rows(lines.withColumn("line", F.translate("line", "\n", " ")), dataset).where(
            F.size(overlong_columns({c: w for c, w in STRICT_WIDTHS.items() if c in columns})) == 0)
        dated = {c: F.concat_ws(" ", F.col("dump_date").cast("string"), c) for c in columns if c in ("tconst", "nconst")}
        return rows.select(*[dated.get(c, F.col(c)).alias(c) for c in columns])

    tables = {table: raw_table(dataset, table) for dataset, table in DATASET_TABLES.items()}
    log = strict.error_log(tables["title_basics"], tables["title_ratings"], tables["title_principals"], tables["name_basics"])
    return log.select(F.left("error_row", F.lit(DAY_LENGTH)).cast("date").alias("dump_date"), "error_desc",
                      F.substring("error_row", DAY_LENGTH + 2, 1 << 30).alias("key"))


def reject_changes(rejects: DataFrame, days: DataFrame) -> DataFrame:
    """Per day of ``days`` and message: rejects, keys not rejected the day before, and keys rejected only then.

    ``days`` may repeat its ``dump_date``; the day before is the previous one that it holds. An alert is
    raised for new keys only, so an error that stays does not alert every day.
    """
    dates = days.agg(F.sort_array(F.collect_set("dump_date")).alias("dates"))
    calendar = dates.select("dates", F.posexplode("dates").alias("i", "dump_date")).select(
        "dump_date", F.get("dates", F.col("i") - 1).alias("previous"), F.get("dates", F.col("i") + 1).alias("next"))
    keys = rejects.groupBy("dump_date", "error_desc", "key").agg(F.count(F.lit(1)).alias("rejects")).join(calendar, "dump_date")
    of_key = Window.partitionBy("error_desc", "key").orderBy("dump_date")
    missing = lambda found, wanted: F.when(F.coalesce(found == wanted, F.lit(False)), 0).otherwise(1)
    none = F.lit(0).cast("bigint")
    changes = keys.select(
        "error_desc", "dump_date", "next", "rejects", missing(F.lag("dump_date").over(of_key), F.col("previous")).cast("bigint").alias("new"),
        missing(F.lead("dump_date").over(of_key), F.col("next")).cast("bigint").alias("gone"))
    counted = changes.select("error_desc", F.inline(F.array(
        F.struct(F.col("dump_date"), F.col("rejects"), F.col("new").alias("new_keys"), none.alias("resolved_keys")),
        F.struct(F.col("next").alias("dump_date"), none.alias("rejects"), none.alias("new_keys"), F.col("gone").alias("resolved_keys")))))
    totals = counted.groupBy("dump_date", "error_desc").agg(*[F.sum(c).alias(c) for c in ("rejects", "new_keys", "resolved_keys")])
    grid = calendar.select("dump_date", F.explode(F.lit(list(MESSAGES))).alias("error_desc"))
    return grid.join(totals, ["dump_date", "error_desc"], "left").na.fill(0, ["rejects", "new_keys", "resolved_keys"]).withColumn(
        "alert", F.col("new_keys") > 0)


def daily_reject_monitor_job(spark: SparkSession, root: str) -> DataFrame:
    """Load errors of every delivered dump day against the day before."""
    lines = read_table(spark, root, "dump_lines")
    return reject_changes(rejects_by_day(lines), lines.select("dump_date"))
