"""Cleaning the stored gold tables of rows that today's data no longer supports.

Upserts update and add rows but never delete, so movies without a rating, former
chart entries and directors who left the top stay forever. A cleanup repeats the three
upserts, takes out the rows whose key today's source lacks, and keeps them in an archive.
Tables, archive and report appear with one commit record, or not at all.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.merge import merge_upsert
from reelhouse.plans import strict
from reelhouse.plans.pipelines import STATE_TABLES
from reelhouse.schemas import DEFAULT_RUN_TS
from reelhouse.session import new_run_dir
from reelhouse.sources.raw import read_table
from reelhouse.sources.warehouse import Run, Warehouse, together

REMOVED_COLUMNS = ["table_name", "genre", "item", "score", "DW_CreateDate", "DW_UpdateDate"]
ARCHIVE, REPORT = "gold/removed_rows", "gold/cleanup_report"


def without_source(stored: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows, repeated ones included, whose key the source lacks; NULL matches NULL."""
    present = source.select(*[F.col(k).alias(f"source_{k}") for k in keys])
    return stored.join(present, reduce(and_, [F.col(k).eqNullSafe(F.col(f"source_{k}")) for k in keys]), "left_anti")


def clean_gold(run: Run, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> None:
    """Upsert the run's silver tables into the three gold tables and archive what they no longer support.

    Popularity comes first, so a movie without a valid rating today counts neither for its genres nor for
    its director. An empty source is taken for a failed delivery: it removes nothing and is reported.
    A gold table that no run has published yet starts from its state table in ``root``.
    """
    stamp = F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")

    def clean(table: str, label: str, source: DataFrame, keys: list[str], score: str, **options) -> DataFrame:
        def combine(stored: DataFrame, rows: DataFrame) -> DataFrame:
            empty = rows.isEmpty()
            removed = without_source(stored, rows, keys).where(F.lit(not empty)).select(
                F.lit(label).alias("table_name"), (F.col("genre") if "genre" in keys else F.lit(None).cast("string")).alias("genre"),
                F.col(keys[-1]).alias("item"), F.col(score).alias("score"), "DW_CreateDate", "DW_UpdateDate", stamp.alias("removed_at"))
            count = run.append(ARCHIVE, removed)
            run.append(REPORT, run.house.spark.createDataFrame(
                [(label, empty, count, run_ts)], "table_name string, source_empty boolean, removed_rows long, run_ts timestamp_ntz"))
            return merge_upsert(stored, rows, keys, run_ts, delete_missing=not empty)

        initial = None if f"gold/{table}" in run.tables else read_table(run.house.spark, root, STATE_TABLES[table])
        return run.merge(f"gold/{table}", source, keys, combine, initial, whole=True, **options)

    movies, ratings, crew = (run.read(f"silver/{t}") for t in ("movies", "ratings", "cast_crew"))
    pop = clean("movie_popularity", "popularity", strict.popularity_source(movies, ratings), ["movie_id"], "popularity_score")
    clean("top_movies_by_genre_table", "top_by_genre", strict.top_by_genre_source(pop, movies, ratings), ["genre", "movie_id"],
          "popularity_score", buckets=1)
    clean("director_analytics_table", "top_directors", strict.top_directors_source(pop, movies, crew), ["director"],
          "avg_popularity_score", buckets=1, null_keys=True)


def clean_warehouse(house: Warehouse, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load silver from the raw tables in ``root``, clean the gold tables and return the removed rows."""
    f = strict.StrictFrames(house.spark, root, run_ts)
    with house.begin(f"cleanup {run_ts.isoformat()}") as run:
        together(*[lambda t=t: run.replace(f"silver/{t}", getattr(f, t)) for t in ("movies", "ratings", "cast_crew")])
        clean_gold(run, root, run_ts)
    parts = {k: p for k, p in house.record()["tables"][ARCHIVE]["parts"].items() if p["run"] == run.name}
    return house.rows({"tables": {ARCHIVE: {**run.tables[ARCHIVE], "parts": parts}}}, ARCHIVE).select(REMOVED_COLUMNS)


def gold_stale_cleanup_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows that a cleanup takes out of the stored gold tables."""
    return clean_warehouse(Warehouse(spark, new_run_dir(spark, "cleanup")), root, run_ts)
