"""The catalogue over the dump days: every version of a title, and the genre charts from day to day.

Delivered lines come in any order, late or twice. They are first reduced to one line for each
title and day; a title's state then carries the newest values forward to the days without a line.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.scalars import split_tokens
from reelhouse.operators.rank import top_n_per_group
from reelhouse.plans.dumps import classify
from reelhouse.plans.lenient import MIN_VOTES, TOP_PER_GENRE
from reelhouse.schemas import DATASET_TABLES, MARKER, RAW_COLUMNS
from reelhouse.session import new_run_dir
from reelhouse.sources.raw import read_table
from reelhouse.sources.tables import publish_version
from reelhouse.streaming.dump_stream import first_delivery, newest_lines, scored_titles

TITLE_VALUES = ("titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres")
RATING_VALUES = ("averageRating", "numVotes")


def daily_lines(lines: DataFrame) -> DataFrame:
    """Per title and dump day the values of its last title line and of its last rating line, NULL without one."""
    def last(dataset: str, names: Sequence[str]) -> Column:
        values = [F.get("fields", F.lit(RAW_COLUMNS[DATASET_TABLES[dataset]].index(n))).alias(n) for n in names]
        return F.max(F.when(F.col("dataset") == dataset, F.struct("file_name", "line_no", *first_delivery(), *values)))

    return classify(lines).where("kind = 'ok' and dataset in ('title.basics', 'title.ratings')").groupBy(
        F.get("fields", F.lit(0)).alias("tconst"), "dump_date").agg(
        last("title.basics", TITLE_VALUES).alias("title"), last("title.ratings", RATING_VALUES).alias("rating"))


def carried_forward(days: DataFrame, key: str, states: Sequence[str]) -> DataFrame:
    """``days`` with each missing state filled by the newest one before it."""
    so_far = Window.partitionBy(key).orderBy("dump_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(key, "dump_date", *[F.last(s, ignorenulls=True).over(so_far).alias(s) for s in states])


def periods(days: DataFrame, key: str, state: Sequence[str]) -> DataFrame:
    """Unbroken periods of equal state: ``valid_from``, and ``valid_to``, NULL for the last.

    Neighbouring days of equal state are one period. Periods of a key neither overlap nor leave gaps.
    """
    order = Window.partitionBy(key).orderBy("dump_date")
    now = F.struct(*state)
    changed = days.withColumn("_before", F.lag(now).over(order)).where(F.col("_before").isNull() | ~now.eqNullSafe(F.col("_before")))
    return changed.select(key, F.col("dump_date").alias("valid_from"), F.date_sub(F.lead("dump_date").over(order), 1).alias("valid_to"), *state)


def title_history(lines: DataFrame) -> DataFrame:
    """Every version of a title and its rating, as delivered, with the days it was valid."""
    days = carried_forward(daily_lines(lines), "tconst", ("title", "rating"))
    values = days.select("tconst", "dump_date", *[f"title.{c}" for c in TITLE_VALUES], *[f"rating.{c}" for c in RATING_VALUES])
    return periods(values, "tconst", TITLE_VALUES + RATING_VALUES)


def genre_charts(lines: DataFrame, days: Sequence[_dt.date], min_votes: int = MIN_VOTES, n: int = TOP_PER_GENRE) -> DataFrame:
    """The best ``n`` movies of each genre on each of ``days``, by the lines delivered for that day and earlier ones.

    ``day`` is the place of a day in ``days``. A movie is scored once for each period without a change, and the period
    is then listed under its days.
    """
    states = carried_forward(newest_lines(lines, "dump_date"), "tconst", ("title", "rating"))
    scored = scored_titles(states, "dump_date", F.col("title.genres").alias("genres"))
    unchanged = periods(scored, "movie_id", ("current", "popularity_score", "num_votes", "genres"))
    numbered = F.array(*[F.struct(F.lit(i).alias("day"), F.lit(d).alias("date")) for i, d in enumerate(days)])
    valid = F.filter(numbered, lambda d: (d["date"] >= F.col("valid_from")) & F.coalesce(d["date"] <= F.col("valid_to"), F.lit(True)))
    listed = unchanged.where(F.col("current") & (F.col("num_votes") >= min_votes)).select("*", F.explode(valid).alias("on"))
    by_genre = listed.select("on.day", "movie_id", "popularity_score", F.explode(split_tokens("genres")).alias("genre"))
    return top_n_per_group(by_genre.where(F.col("genre") != MARKER), ["day", "genre"], [
        F.col("popularity_score").desc_nulls_last(), F.col("movie_id").asc()], n, rank_col="rank").select("day", "genre", "movie_id", "rank")


def chart_moves(charts: DataFrame, days: Sequence[_dt.date]) -> DataFrame:
    """Movies on a day's chart or on that of the day before, with both ranks and the move between them."""
    before = charts.where(F.col("day") < len(days) - 1).select((F.col("day") + 1).alias("day"), "genre", "movie_id", F.col("rank").alias("previous_rank"))
    rank, previous = F.col("rank"), F.col("previous_rank")
    move = (F.when(previous.isNull(), "new").when(rank.isNull(), "left").when(rank < previous, "up").when(rank > previous, "down").otherwise("same"))
    date = F.get(F.array(*map(F.lit, days)), F.col("day"))
    return charts.join(before, ["day", "genre", "movie_id"], "full").select(
        date.alias("dump_date"), "genre", "movie_id", "rank", "previous_rank", move.alias("move"))


# ---------------------------------------------------------------- jobs

def title_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The history table over all delivered lines, stored as a new version."""
    path, _ = publish_version(title_history(read_table(spark, root, "dump_lines")), f"{new_run_dir(spark, 'history')}/titles")
    return spark.read.parquet(path)


def genre_chart_moves_job(spark: SparkSession, root: str) -> DataFrame:
    """The moves on the genre charts of all dump days; the charts are stored first."""
    lines = read_table(spark, root, "dump_lines")
    days = [r[0] for r in lines.select("dump_date").distinct().orderBy("dump_date").collect()]  # one value for each dump day
    if not days:
        return spark.createDataFrame([], "dump_date date, genre string, movie_id string, rank int, previous_rank int, move string")
    path, _ = publish_version(genre_charts(lines, days), f"{new_run_dir(spark, 'history')}/genre_charts")
    return chart_moves(spark.read.parquet(path), days)
