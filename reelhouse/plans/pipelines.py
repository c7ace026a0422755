"""Pipelines: bronze loads and the lenient and strict runs over all layers.

Lenient runs store every layer as Parquet partitioned by ``ingestion_date``
and replace only the run date's partitions, so earlier dates stay and a rerun
of a date is idempotent. Layers hand data over through the stored tables
only, and each layer reads just the run date's partition.

The strict run writes bronze, silver and the three upserted gold tables and appends
the reject log, and publishes them all with one commit record; a failed step is
logged and leaves every table as the run before left it.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.merge import merge_upsert
from reelhouse.plans import lenient, strict
from reelhouse.schemas import DEFAULT_RUN_DATE, DEFAULT_RUN_TS, LENIENT_BRONZE_NAMES, RAW_COLUMNS, raw_schema
from reelhouse.sources.raw import MissingTableError, read_raw, read_table, read_tsv
from reelhouse.sources.tables import (
    export_csv,
    path_exists,
    publish_version,
    read_snapshot,
    small_reads,
    write_append,
    write_snapshot,
)
from reelhouse.sources.warehouse import Run, Warehouse, together

log = logging.getLogger(__name__)

DATE = lenient.DATE
LAYERS = ("bronze", "silver", "gold")
SILVER_TABLES = ("movies", "ratings", "principals", "names", "cast_crew")
GOLD_TABLES = ("popularity", "top_by_genre", "top_directors")

RESULT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])


# ---------------------------------------------------------------- lenient bronze

def bronze_snapshot(spark: SparkSession, dump_files: dict[str, str], bronze_root: str,
                    run_date: _dt.date = DEFAULT_RUN_DATE) -> dict[str, int]:
    """Read each raw dump file under its fixed all-string schema (quoting off),
    stamp the run date and replace that date in the bronze table.

    ``dump_files`` maps raw table names to dump files or folders. Returns rows
    written per bronze table; an empty file writes nothing and keeps old data.
    """
    def load(table: str) -> int:
        df = lenient.stamp_date(read_tsv(spark, dump_files[table], table), run_date)
        return write_snapshot(df, f"{bronze_root}/{LENIENT_BRONZE_NAMES[table]}")

    with small_reads(spark):
        written = together(*[partial(load, table) for table in dump_files]) if dump_files else []
    return dict(zip([LENIENT_BRONZE_NAMES[table] for table in dump_files], written))


def bronze_schema(table: str) -> T.StructType:
    return T.StructType(raw_schema(table).fields + [T.StructField(DATE, T.DateType())])


def snapshot_counts(spark: SparkSession, root: str, tables: dict[str, T.StructType], layer: str | None = None,
                    run_date: _dt.date | None = None) -> DataFrame:
    """Rows stored per table and ingestion date (optionally one date)."""
    out = None
    for name, schema in tables.items():
        df = read_snapshot(spark, f"{root}/{name}", schema=schema, run_date=run_date)
        part = df.groupBy(DATE).agg(F.count(F.lit(1)).alias("row_count")).select(
            *([F.lit(layer).alias("layer")] if layer else []), F.lit(name).alias("table_name"), DATE, "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def bronze_snapshot_counts(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Per bronze table and stored ingestion date: rows stored."""
    return snapshot_counts(spark, bronze_root, {LENIENT_BRONZE_NAMES[t]: bronze_schema(t) for t in RAW_COLUMNS})


# ---------------------------------------------------------------- lenient run

def _read_layer(spark: SparkSession, path: str, name: str, schema: T.StructType, run_date: _dt.date | None) -> DataFrame:
    if not path_exists(spark, path):
        raise MissingTableError(f"input table {name!r} not found at {path}")
    return read_snapshot(spark, path, schema=schema, run_date=run_date)


def layer_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Columns of the stored silver and gold tables, so that empty ones can be read."""
    b = {t: spark.createDataFrame([], bronze_schema(t)) for t in RAW_COLUMNS}
    principals, names = lenient.silver_principals(b["title_principals"]), lenient.silver_names(b["name_basics"])
    silver = {"movies": lenient.silver_movies(b["title_basics"]), "ratings": lenient.silver_ratings(b["title_ratings"]),
              "principals": principals, "names": names, "cast_crew": lenient.silver_cast_crew(principals, names)}
    popularity = lenient.popularity(silver["movies"], silver["ratings"])
    gold = {"popularity": popularity, "top_by_genre": lenient.top_by_genre(popularity),
            "top_directors": lenient.top_directors(silver["cast_crew"], popularity)}
    return {name: df.schema for name, df in {**silver, **gold}.items()}


def run_lenient(spark: SparkSession, warehouse: str, run_date: _dt.date = DEFAULT_RUN_DATE,
                layer: str = "all", dump_files: dict[str, str] | None = None,
                date_filter: bool = True, write_mode: str = "replace") -> DataFrame:
    """Run one layer (bronze, silver, gold) or all of them for ``run_date``.

    Each layer reads only the run date's partition of its input; with
    ``date_filter`` off, silver and gold reprocess every stored date (all keys
    include the date, so dates never mix). ``write_mode`` "replace" replaces
    the dates written and keeps the others; "append" adds rows as they are.

    Returns one row per table written with its row count. Gold is skipped when
    the silver movies or ratings are empty. A missing input table is an error
    naming it.
    """
    if layer not in LAYERS + ("all",):
        raise ValueError(f"unknown layer {layer!r}")
    if write_mode not in ("replace", "append"):
        raise ValueError(f"unknown write mode {write_mode!r}")
    rows: list[tuple[str, str, int]] = []
    run = LAYERS if layer == "all" else (layer,)
    read_date = run_date if date_filter else None
    schemas = layer_schemas(spark)

    def store(df: DataFrame, path: str, dates: list | None = None) -> int:
        return write_snapshot(df, path, dates=dates) if write_mode == "replace" else write_append(df, path, [DATE])

    def store_all(layer: str, tables: dict[str, DataFrame], dates: list | None = None) -> None:
        """Stores tables that do not depend on each other side by side."""
        written = together(*[partial(store, df, f"{warehouse}/{layer}/{name}", dates) for name, df in tables.items()])
        rows.extend((layer, name, n) for name, n in zip(tables, written))

    def dates_of(df: DataFrame) -> list:
        """The dates this run processes: one, or the few that are stored."""
        return [run_date] if date_filter else [r[0] for r in df.select(DATE).distinct().collect()]

    if "bronze" in run:
        if not dump_files:
            raise MissingTableError("the bronze layer needs the raw dump files")
        with small_reads(spark):
            store_all("bronze", {LENIENT_BRONZE_NAMES[table]: lenient.stamp_date(read_tsv(spark, path, table), run_date)
                                 for table, path in dump_files.items()})

    if "silver" in run:
        b = {t: _read_layer(spark, f"{warehouse}/bronze/{n}", n, bronze_schema(t), read_date) for t, n in LENIENT_BRONZE_NAMES.items()}
        dates = dates_of(b["title_basics"])
        movies = lenient.silver_movies(b["title_basics"])
        ratings = lenient.silver_ratings(b["title_ratings"])
        principals = lenient.silver_principals(b["title_principals"])
        names = lenient.silver_names(b["name_basics"])
        store_all("silver", {"movies": movies, "ratings": ratings, "principals": principals, "names": names}, dates)
        # cast and crew is built from the stored silver tables, not recomputed.
        p = read_snapshot(spark, f"{warehouse}/silver/principals", schema=principals.schema, run_date=read_date)
        n = read_snapshot(spark, f"{warehouse}/silver/names", schema=names.schema, run_date=read_date)
        rows.append(("silver", "cast_crew", store(lenient.silver_cast_crew(p, n), f"{warehouse}/silver/cast_crew", dates)))

    if "gold" in run:
        s = {t: _read_layer(spark, f"{warehouse}/silver/{t}", t, schemas[t], read_date) for t in ("movies", "ratings", "cast_crew")}
        if s["movies"].isEmpty() or s["ratings"].isEmpty():
            log.warning("silver movies or ratings of %s are empty; gold is skipped", run_date)
        else:
            dates = dates_of(s["movies"])
            pop = lenient.popularity(s["movies"], s["ratings"])
            rows.append(("gold", "popularity", store(pop, f"{warehouse}/gold/popularity", dates)))
            pop = read_snapshot(spark, f"{warehouse}/gold/popularity", schema=pop.schema, run_date=read_date)
            store_all("gold", {"top_by_genre": lenient.top_by_genre(pop), "top_directors": lenient.top_directors(s["cast_crew"], pop)}, dates)

            def export(name: str) -> None:
                stored = read_snapshot(spark, f"{warehouse}/gold/{name}", schema=schemas[name], run_date=run_date)
                export_csv(stored, f"{warehouse}/gold/{name}.csv")

            together(*[partial(export, name) for name in GOLD_TABLES])

    return spark.createDataFrame(rows, RESULT_SCHEMA)


def lenient_table_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows per stored lenient table and ingestion date, over all layers."""
    out, schemas, raw = None, layer_schemas(spark), {n: t for t, n in LENIENT_BRONZE_NAMES.items()}
    for layer, names in (("bronze", LENIENT_BRONZE_NAMES.values()), ("silver", SILVER_TABLES),
                         ("gold", GOLD_TABLES)):
        for name in names:
            path = f"{warehouse}/{layer}/{name}"
            if not path_exists(spark, path):
                continue
            part = (read_snapshot(spark, path, schema=schemas[name] if name in schemas else bronze_schema(raw[name])).groupBy(DATE).agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), DATE, "row_count"))
            out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- strict bronze

REFRESH_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
])


def bronze_refresh_load(spark: SparkSession, root: str, warehouse: str,
                        run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Replace each strict bronze table with the latest delivery (a new version)
    and report overlong rows; one result row per table."""
    rows = []
    for table in RAW_COLUMNS:
        loaded, rejects = strict.bronze_refresh(read_raw(spark, root, table), table, run_ts)
        _, n_loaded = publish_version(loaded, f"{warehouse}/bronze/{table}")
        n_rejected = write_append(rejects, f"{warehouse}/bronze/_rejects", ["table_name"])
        rows.append((table, n_loaded, n_rejected))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


# ---------------------------------------------------------------- strict daily run

STRICT_RESULT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

STATE_TABLES = {
    "movie_popularity": "popularity_state",
    "top_movies_by_genre_table": "genre_top_state",
    "director_analytics_table": "director_state",
}


def merge_gold(run: Run, root: str, run_ts: _dt.datetime) -> None:
    """Upsert the run's silver tables into the three gold tables, popularity first.

    A gold table that no run has published yet starts from its state table in ``root``.
    """
    def upsert(name: str, source: DataFrame, keys: list[str], **options) -> DataFrame:
        table = f"gold/{name}"
        initial = None if table in run.tables else read_table(run.house.spark, root, STATE_TABLES[name])
        return run.merge(table, source, keys, lambda stored, rows: merge_upsert(stored, rows, keys, run_ts), initial, **options)

    movies, ratings, crew = (run.read(f"silver/{t}") for t in ("movies", "ratings", "cast_crew"))
    pop = upsert("movie_popularity", strict.popularity_source(movies, ratings), ["movie_id"])
    # A few rows for each genre, and a few directors.
    together(
        lambda: upsert("top_movies_by_genre_table", strict.top_by_genre_source(pop, movies, ratings), ["genre", "movie_id"], buckets=1),
        lambda: upsert("director_analytics_table", strict.top_directors_source(pop, movies, crew), ["director"], buckets=1, null_keys=True))


def run_strict(house: Warehouse, name: str, read_tables: Callable[[], dict[str, DataFrame]], root: str, run_ts: _dt.datetime,
               checked_rows_only: bool = False) -> DataFrame:
    """Bronze refresh, silver with reject log, then the three gold upserts, published together as run ``name``.

    Silver is built from the raw tables that ``read_tables`` gives, or with ``checked_rows_only`` from the bronze tables, which leave out
    rows that are too wide. A failing step is appended to the error log with a NULL ``error_row`` and re-raised;
    every table then stays as the run before left it, and rejects are logged only by the run that succeeds.
    """
    spark = house.spark
    try:
        raw = read_tables()
        with house.begin(name) as run:
            bronze = {t: strict.bronze_refresh(raw[t], t, run_ts) for t in RAW_COLUMNS}
            together(*[lambda t=t: run.replace(f"bronze/{t}", bronze[t][0]) for t in RAW_COLUMNS],
                     lambda: run.append("bronze/rejects", reduce(DataFrame.unionByName, [rejects for _, rejects in bronze.values()])))
            source = {t: run.read(f"bronze/{t}") for t in RAW_COLUMNS} if checked_rows_only else raw
            titles, ratings, credits, names = (source[t] for t in ("title_basics", "title_ratings", "title_principals", "name_basics"))
            *_, logged = together(
                lambda: run.replace("silver/movies", strict.silver_movies(titles, run_ts)),
                lambda: run.replace("silver/ratings", strict.silver_ratings(ratings, run_ts)),
                lambda: run.replace("silver/cast_crew", strict.silver_cast_crew(credits, names, run_ts)),
                lambda: run.append("silver/error_log", strict.error_log(titles, ratings, credits, names, run_ts)))
            merge_gold(run, root, run_ts)
    except Exception as exc:
        failure = spark.createDataFrame(
            [(strict.PROC_NAME, None, f"run failed: {type(exc).__name__}: {exc}", run_ts)], strict.ERROR_LOG_SCHEMA)
        with house.begin(f"{name}, failed") as note:
            note.append("silver/error_log", failure)
        log.error("strict run %s failed: %s", name, exc)
        raise
    tables = [*(f"bronze/{t}" for t in RAW_COLUMNS), "silver/movies", "silver/ratings", "silver/cast_crew", *(f"gold/{t}" for t in STATE_TABLES)]
    return spark.createDataFrame([(*t.split("/"), run.size(t)) for t in tables] + [("silver", "error_log", logged)], STRICT_RESULT_SCHEMA)


def run_strict_daily(spark: SparkSession, root: str, warehouse: str, run_ts: _dt.datetime = DEFAULT_RUN_TS,
                     dump_files: dict[str, str] | None = None) -> DataFrame:
    """The strict run of one day; one run timestamp stamps every table.

    Raw tables come from ``root``, or from the tab-separated ``dump_files``, which map
    raw table names to files or folders; the first run takes its gold tables from ``root``.
    """
    return run_strict(Warehouse(spark, warehouse), run_ts.isoformat(), lambda: strict.raw_tables(spark, root, dump_files),
                      root, run_ts)


# ---------------------------------------------------------------- jobs

def bronze_refresh_load_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Strict bronze refresh of the four raw tables into a fresh warehouse."""
    from reelhouse.session import new_run_dir
    return bronze_refresh_load(spark, root, new_run_dir(spark, "strict"), run_ts)


def strict_daily_run_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One strict daily run with the stored state tables as current gold."""
    from reelhouse.session import new_run_dir
    return run_strict_daily(spark, root, new_run_dir(spark, "strict"), run_ts)
