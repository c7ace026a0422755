"""The strict profile: validated silver with a reject log, upserted gold.

Strict stages raw text, keeps the most complete row per key, and only then
validates, so a fuller but invalid copy removes its key. Rejected rows are
logged with a reason. Gold tables are keyed and upserted: matched keys are
updated and stamped, new keys inserted, and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.scalars import (
    is_marker_or_null,
    log_weighted_score,
    parse_double,
    parse_int,
    round_half_up_exact,
    split_tokens,
    text_length,
)
from reelhouse.operators.clean import overlong_columns
from reelhouse.operators.dedup import keep_best_per_key
from reelhouse.operators.join import splittable_join
from reelhouse.operators.merge import check_unique_keys, merge_upsert
from reelhouse.operators.rank import top_k, top_n_per_group
from reelhouse.schemas import DEFAULT_RUN_TS, MARKER, RAW_COLUMNS, STRICT_WIDTHS
from reelhouse.session import new_run_dir
from reelhouse.sources.raw import read_raw, read_table, read_tsv_verbatim
from reelhouse.sources.tables import publish_version, read_latest, write_append

PROC_NAME = "load_silver"
MSG_DUPLICATE = "Duplicate movie_id detected"
MSG_INVALID_MOVIE = "Invalid year or runtime (including 0 or negative), or title length"
MSG_INVALID_RATING = "Invalid average_rating or num_votes"
MSG_ORPHAN = "Unmatched nconst in name_basics"

MIN_YEAR = 2000
MAX_TITLE_LENGTH = 1000
MAX_NAME_LENGTH = 500
MIN_VOTES = 5000

ERROR_LOG_SCHEMA = T.StructType([
    T.StructField("proc_name", T.StringType()),
    T.StructField("error_row", T.StringType()),
    T.StructField("error_desc", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])


def _ts(run_ts: _dt.datetime):
    return F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def _present(c: str):
    return (~is_marker_or_null(c)).cast("int")


# ---------------------------------------------------------------- bronze

def bronze_refresh(raw: DataFrame, table: str, run_ts: _dt.datetime,
                   widths: dict[str, int] = STRICT_WIDTHS) -> tuple[DataFrame, DataFrame]:
    """Fit one raw table to its declared bronze table.

    NULL and empty cells become the marker; other values are kept byte for
    byte. Rows with a value longer than its declared width are not loaded;
    they are returned separately, one report row per row with its overlong columns.
    Returns ``(loaded, rejects)``; loaded rows carry ``DW_LoadDate``.
    """
    cols = RAW_COLUMNS[table]
    filled = raw.select(*[F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(MARKER))
                          .otherwise(F.col(c)).alias(c) for c in cols])
    flagged = filled.withColumn("__over", overlong_columns({c: widths[c] for c in cols if c in widths}))
    loaded = flagged.where(F.size("__over") == 0).drop("__over").withColumn("DW_LoadDate", _ts(run_ts))
    rejects = (flagged.where(F.size("__over") > 0)
               .select(F.lit(table).alias("table_name"), F.col(cols[0]).alias("row_key"),
                       F.array_join("__over", ",").alias("column_names"))
               .withColumn("DW_LoadDate", _ts(run_ts)))
    return loaded, rejects


# ---------------------------------------------------------------- silver

def staged_movies(titles: DataFrame) -> DataFrame:
    """Raw movie rows (title type exactly 'movie'), the columns silver needs."""
    return titles.where(F.col("titleType") == "movie").select(
        "tconst", "primaryTitle", "startYear", "runtimeMinutes", "genres")


def broken_rules(rules: dict[str, Column]) -> Column:
    """Names of the rules that a row breaks, in their order; a rule that gives NULL is broken."""
    named = F.array(*[F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()])
    return F.filter(named, lambda name: name.isNotNull())


def judged_movies(titles: DataFrame, min_year: int = MIN_YEAR, min_runtime: int = 1) -> DataFrame:
    """Most complete raw row per movie id, typed, with the rules it breaks: year >= ``min_year``,
    runtime >= ``min_runtime``, title 1 to 1000 long."""
    staged = staged_movies(titles)
    title_present = (F.col("primaryTitle").isNotNull() & (F.col("primaryTitle") != "")).cast("int")
    score = title_present + _present("startYear") + _present("runtimeMinutes") + _present("genres")
    best = keep_best_per_key(staged, ["tconst"], [
        score.desc(), F.col("primaryTitle").asc_nulls_last(), F.col("startYear").asc_nulls_last(),
        F.col("runtimeMinutes").asc_nulls_last(), F.col("genres").asc_nulls_last()])
    typed = best.select(F.col("tconst").alias("movie_id"), F.col("primaryTitle").alias("title"),
                        parse_int("startYear", strip_spaces=True).alias("year"),
                        parse_int("runtimeMinutes", strip_spaces=True).alias("runtime_minutes"),
                        F.nullif(F.col("genres"), F.lit(MARKER)).alias("genres"))
    return typed.withColumn("broken", broken_rules({
        "year": F.col("year") >= min_year, "runtime": F.col("runtime_minutes") >= min_runtime,
        "title": text_length("title").between(1, MAX_TITLE_LENGTH)}))


def silver_movies(titles: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS, min_year: int = MIN_YEAR,
                  min_runtime: int = 1) -> DataFrame:
    """Most complete raw row per movie id, if it breaks no rule."""
    judged = judged_movies(titles, min_year, min_runtime)
    return judged.where(F.size("broken") == 0).drop("broken").withColumn("DW_CreateDate", _ts(run_ts))


RATING_RULES = ("rating", "votes")


def judged_ratings(ratings: DataFrame) -> DataFrame:
    """Most complete raw row per title id, typed, with the rules it breaks: rating 0 to 10, votes >= 0."""
    score = _present("averageRating") + _present("numVotes")
    best = keep_best_per_key(ratings.select("tconst", "averageRating", "numVotes"), ["tconst"], [
        score.desc(), F.col("averageRating").asc_nulls_last(), F.col("numVotes").asc_nulls_last()])
    typed = best.select(F.col("tconst").alias("movie_id"),
                        parse_double("averageRating", strip_spaces=True).alias("average_rating"),
                        parse_int("numVotes", strip_spaces=True).alias("num_votes"))
    return typed.withColumn("broken", broken_rules(dict(zip(RATING_RULES, (
        F.col("average_rating").between(0, 10), F.col("num_votes") >= 0)))))


def silver_ratings(ratings: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Most complete raw row per title id, if it breaks no rule."""
    return judged_ratings(ratings).where(F.size("broken") == 0).drop("broken").withColumn("DW_CreateDate", _ts(run_ts))


def staged_cast_crew(principals: DataFrame, names: DataFrame) -> DataFrame:
    """Every credit left-joined to every person row with the same id (raw text)."""
    credits = principals.select(F.col("tconst").alias("movie_id"), F.col("nconst").alias("person_id"),
                                F.col("category").alias("role"))
    people = names.select(F.col("nconst").alias("person_id"), F.col("primaryName").alias("person_name"))
    return splittable_join(credits, people, ["person_id"], "left").select("movie_id", "person_id", "person_name", "role")


def silver_cast_crew(principals: DataFrame, names: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One row per movie and person; name validated by length, then markers to NULL.

    The most complete combination of a name row and a credit has the best of each, so both are
    chosen before the join and the credits of one busy person are not gathered for it.
    """
    is_director = F.coalesce(F.col("category") == "director", F.lit(False))
    credits = keep_best_per_key(principals.select("tconst", "nconst", "category"), ["tconst", "nconst"], [
        _present("category").desc(), is_director.desc(), F.col("category").asc_nulls_last()])
    people = keep_best_per_key(names.select("nconst", "primaryName"), ["nconst"], [
        _present("primaryName").desc(), F.col("primaryName").asc_nulls_last()])
    valid = staged_cast_crew(credits, people).where(text_length("person_name").between(1, MAX_NAME_LENGTH))
    return valid.select("movie_id", "person_id",
                        F.nullif(F.col("person_name"), F.lit(MARKER)).alias("person_name"),
                        F.nullif(F.col("role"), F.lit(MARKER)).alias("role"),
                        _ts(run_ts).alias("DW_CreateDate"))


def _log_rows(df: DataFrame, key: str, message: str, run_ts: _dt.datetime) -> DataFrame:
    return df.select(F.lit(PROC_NAME).alias("proc_name"), F.col(key).cast("string").alias("error_row"),
                     F.lit(message).alias("error_desc"), _ts(run_ts).alias("timestamp"))


def invalid_movie_condition():
    """A staged movie row that fails validation (NULL runtime alone does not)."""
    year = parse_int("startYear", strip_spaces=True)
    runtime = parse_int("runtimeMinutes", strip_spaces=True)
    bad = (year.isNull() | (year < MIN_YEAR) | (runtime <= 0) | F.col("primaryTitle").isNull()
           | ~text_length("primaryTitle").between(1, MAX_TITLE_LENGTH))
    return F.coalesce(bad, F.lit(False))


def invalid_rating_condition():
    """A ratings row with a missing or out-of-range rating, or negative votes."""
    rating = parse_double("averageRating", strip_spaces=True)
    votes = parse_int("numVotes", strip_spaces=True)
    return F.coalesce(rating.isNull() | ~rating.between(0, 10) | (votes < 0), F.lit(False))


def error_log(titles: DataFrame, ratings: DataFrame, principals: DataFrame, names: DataFrame,
              run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The reject log of one strict silver load, each reject logged once.

    Duplicate movie ids, invalid staged movie rows and invalid ratings rows
    (both before dedup), and staged credits whose person is unknown or unnamed.
    """
    staged = staged_movies(titles)
    dups = staged.groupBy("tconst").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    bad_movies = staged.where(invalid_movie_condition())
    bad_ratings = ratings.where(invalid_rating_condition())
    orphans = staged_cast_crew(principals, names).where(F.col("person_name").isNull())
    return (_log_rows(dups, "tconst", MSG_DUPLICATE, run_ts)
            .unionByName(_log_rows(bad_movies, "tconst", MSG_INVALID_MOVIE, run_ts))
            .unionByName(_log_rows(bad_ratings, "tconst", MSG_INVALID_RATING, run_ts))
            .unionByName(_log_rows(orphans, "person_id", MSG_ORPHAN, run_ts)))


def load_metrics(titles: DataFrame, ratings: DataFrame, principals: DataFrame, names: DataFrame,
                 run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Row reconciliation per entity: staged, distinct keys, loaded, logged and
    keys that vanished without a log row."""
    def entity(name, staged, keys, loaded, loaded_keys, logged, log_key):
        groups = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        not_loaded = groups.join(loaded.select(*loaded_keys).toDF(*keys), list(keys), "left_anti")
        logged_ids = logged.select("error_row").distinct()
        unlogged = not_loaded.join(logged_ids, F.col(log_key).eqNullSafe(F.col("error_row")), "left_anti")
        counts = (groups.select(F.lit("staged_rows").alias("m"), F.col("n").alias("v"))
                  .unionByName(groups.select(F.lit("distinct_keys").alias("m"), F.lit(1).cast("bigint").alias("v")))
                  .unionByName(loaded.select(F.lit("loaded_rows").alias("m"), F.lit(1).cast("bigint").alias("v")))
                  .unionByName(logged.select(F.lit("logged_rows").alias("m"), F.lit(1).cast("bigint").alias("v")))
                  .unionByName(unlogged.select(F.lit("unlogged_keys").alias("m"), F.lit(1).cast("bigint").alias("v"))))
        names = ["staged_rows", "distinct_keys", "loaded_rows", "logged_rows", "unlogged_keys"]
        return counts.groupBy().agg(*[
            F.coalesce(F.sum(F.when(F.col("m") == n, F.col("v"))), F.lit(0)).cast("bigint").alias(n)
            for n in names]).select(F.lit(name).alias("entity"), *names)

    log = error_log(titles, ratings, principals, names, run_ts)
    movies = entity("movies", staged_movies(titles), ["tconst"], silver_movies(titles, run_ts), ["movie_id"],
                    log.where(F.col("error_desc") == MSG_INVALID_MOVIE), "tconst")
    rates = entity("ratings", ratings.select("tconst"), ["tconst"], silver_ratings(ratings, run_ts), ["movie_id"],
                   log.where(F.col("error_desc") == MSG_INVALID_RATING), "tconst")
    crew = entity("cast_crew", staged_cast_crew(principals, names), ["movie_id", "person_id"],
                  silver_cast_crew(principals, names, run_ts), ["movie_id", "person_id"],
                  log.where(F.col("error_desc") == MSG_ORPHAN), "person_id")
    return movies.unionByName(rates).unionByName(crew)


# ---------------------------------------------------------------- gold

def popularity_source(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Validated movies with ratings, scored and rounded to 2 decimals."""
    j = movies.select("movie_id", "title").join(
        ratings.select("movie_id", "average_rating", "num_votes"), "movie_id", "inner")
    score = round_half_up_exact(log_weighted_score("average_rating", "num_votes"))
    return j.select("movie_id", "title", "average_rating", "num_votes", score.alias("popularity_score"))


def merge_popularity(state: DataFrame, movies: DataFrame, ratings: DataFrame,
                     run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Upsert today's scores into the stored popularity table (checked keys)."""
    source = popularity_source(movies, ratings)
    check_unique_keys(source, ["movie_id"])
    return merge_upsert(state, source, ["movie_id"], run_ts)


def genre_tokens(df: DataFrame, col: str = "genres", keep_empty: bool = True) -> DataFrame:
    """One row per distinct space-trimmed genre token; NULL lists give no rows."""
    return df.select(*df.columns, F.explode(split_tokens(col, drop_empty=not keep_empty)).alias("genre"))


def top_by_genre_source(pop: DataFrame, movies: DataFrame, ratings: DataFrame, n: int = 10,
                        min_votes: int = MIN_VOTES) -> DataFrame:
    """Best ``n`` per genre by stored (rounded) popularity among movies with enough votes."""
    j = (pop.select("movie_id", "title", "popularity_score")
         .join(movies.select("movie_id", "genres"), "movie_id", "inner")
         .join(ratings.select("movie_id", "num_votes"), "movie_id", "inner")
         .where(F.col("num_votes") >= min_votes))
    per_genre = genre_tokens(j, keep_empty=True)
    top = top_n_per_group(per_genre, ["genre"], [F.col("popularity_score").desc_nulls_last(),
                                                  F.col("movie_id").asc()], n)
    return top.select("genre", "movie_id", "title", "popularity_score", "num_votes")


def merge_top_by_genre(state: DataFrame, pop: DataFrame, movies: DataFrame, ratings: DataFrame,
                       run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Upsert today's top 10 per genre into the stored genre table; nothing leaves it."""
    source = top_by_genre_source(pop, movies, ratings)
    return merge_upsert(state, source, ["genre", "movie_id"], run_ts)


def top_directors_source(pop: DataFrame, movies: DataFrame, cast_crew: DataFrame, k: int = 5,
                         min_movies: int = 3) -> DataFrame:
    """Top ``k`` director names by rounded mean of stored scores, among names with
    at least ``min_movies`` distinct movies from 2000 on.

    Grouping is by name, so namesakes merge. The mean of the 2-decimal scores is
    computed exactly in integer cents and rounded half up.
    """
    j = (cast_crew.where(F.col("role") == "director").select("movie_id", "person_name")
         .join(pop.select("movie_id", "popularity_score"), "movie_id", "inner")
         .join(movies.where(F.col("year") >= MIN_YEAR).select("movie_id"), "movie_id", "inner"))
    cents = F.round(F.col("popularity_score") * 100).cast("bigint")
    g = j.groupBy("person_name").agg(F.sum(cents).alias("s"), F.count("popularity_score").alias("n"),
                                     F.count_distinct("movie_id").alias("movie_count"))
    avg = F.when(F.col("n") > 0, F.expr("(2 * s + n) div (2 * n)") / F.lit(100.0))
    scored = g.where(F.col("movie_count") >= min_movies).select(
        F.col("person_name").alias("director"), avg.alias("avg_popularity_score"),
        F.col("movie_count").cast("int").alias("movie_count"))
    return top_k(scored, [F.col("avg_popularity_score").desc_nulls_last(), F.col("director").asc_nulls_last()], k)


def merge_directors(state: DataFrame, pop: DataFrame, movies: DataFrame, cast_crew: DataFrame,
                    run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Upsert today's top 5 directors into the stored table, matching names null-safely."""
    source = top_directors_source(pop, movies, cast_crew)
    return merge_upsert(state, source, ["director"], run_ts, null_safe=True)


def rating_ranking(movies: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Best ``n`` movies per genre by rating, then votes, then year, rank kept.

    Genre tokens are trimmed; empty tokens and missing lists are dropped. Only
    non-negative ratings count; there is no vote floor.
    """
    j = (movies.select("movie_id", "title", "year", "runtime_minutes", "genres")
         .join(ratings.select("movie_id", "average_rating", "num_votes"), "movie_id", "inner")
         .where(F.col("average_rating") >= 0))
    per_genre = genre_tokens(j, keep_empty=False)
    ranked = top_n_per_group(per_genre, ["genre"], [
        F.col("average_rating").desc_nulls_last(), F.col("num_votes").desc_nulls_last(),
        F.col("year").desc_nulls_last(), F.col("movie_id").asc_nulls_last()], n, rank_col="rank")
    return ranked.select("genre", "movie_id", "title", "year", "runtime_minutes", "average_rating",
                         "num_votes", "rank")


# ---------------------------------------------------------------- frames and jobs

def raw_tables(spark: SparkSession, root: str, dump_files: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The raw tables in ``root``, or those in the tab-separated ``dump_files``."""
    if dump_files:
        return {t: read_tsv_verbatim(spark, dump_files[t], t) for t in RAW_COLUMNS}
    return {t: read_raw(spark, root, t) for t in RAW_COLUMNS}


class StrictFrames:
    """Lazily built strict frames over a folder of raw and stored tables."""

    def __init__(self, spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS):
        self.spark, self.root, self.run_ts = spark, root, run_ts

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.root, table)

    @property
    def movies(self) -> DataFrame:
        return silver_movies(self.raw("title_basics"), self.run_ts)

    @property
    def ratings(self) -> DataFrame:
        return silver_ratings(self.raw("title_ratings"), self.run_ts)

    @property
    def cast_crew(self) -> DataFrame:
        return silver_cast_crew(self.raw("title_principals"), self.raw("name_basics"), self.run_ts)

    @property
    def error_log(self) -> DataFrame:
        return error_log(self.raw("title_basics"), self.raw("title_ratings"), self.raw("title_principals"),
                         self.raw("name_basics"), self.run_ts)

    def state(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def _publish_and_read(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    path, _ = publish_version(df, table)
    return spark.read.parquet(path)


def silver_movies_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Strict silver movies, published as a full replacement."""
    table = f"{new_run_dir(spark, 'strict')}/silver/movies"
    return _publish_and_read(spark, StrictFrames(spark, root, run_ts).movies, table)


def silver_ratings_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Strict silver ratings, published as a full replacement."""
    table = f"{new_run_dir(spark, 'strict')}/silver/ratings"
    return _publish_and_read(spark, StrictFrames(spark, root, run_ts).ratings, table)


def silver_cast_crew_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Strict silver cast and crew, published as a full replacement."""
    table = f"{new_run_dir(spark, 'strict')}/silver/cast_crew"
    return _publish_and_read(spark, StrictFrames(spark, root, run_ts).cast_crew, table)


def error_log_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Append one load's rejects to the error log and return the appended rows."""
    path = f"{new_run_dir(spark, 'strict')}/silver/error_log"
    write_append(StrictFrames(spark, root, run_ts).error_log, path)
    return spark.read.schema(ERROR_LOG_SCHEMA).parquet(path)


def load_metrics_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per-entity reconciliation of the strict load, stored per run."""
    f = StrictFrames(spark, root, run_ts)
    metrics = load_metrics(f.raw("title_basics"), f.raw("title_ratings"), f.raw("title_principals"),
                           f.raw("name_basics"), run_ts)
    path = f"{new_run_dir(spark, 'strict')}/silver/load_metrics"
    write_append(metrics.withColumn("run_ts", _ts(run_ts)), path)
    return spark.read.parquet(path).where(F.col("run_ts") == _ts(run_ts)).drop("run_ts")


def _stored_silver(spark: SparkSession, f: StrictFrames, base: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """Publish the named silver tables once and read them back, so later steps
    read stored rows instead of recomputing the cleaning."""
    return {n: _publish_and_read(spark, getattr(f, n), f"{base}/silver/{n}") for n in names}


def popularity_merge_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Upsert today's strict popularity into the stored table; publish a new version."""
    f = StrictFrames(spark, root, run_ts)
    base = new_run_dir(spark, "strict")
    s = _stored_silver(spark, f, base, ("movies", "ratings"))
    merged = merge_popularity(f.state("popularity_state"), s["movies"], s["ratings"], run_ts)
    return _publish_and_read(spark, merged, f"{base}/gold/movie_popularity")


def top_by_genre_merge_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Merge popularity, then upsert the top 10 per genre into the stored genre table."""
    f = StrictFrames(spark, root, run_ts)
    base = new_run_dir(spark, "strict")
    s = _stored_silver(spark, f, base, ("movies", "ratings"))
    pop = _publish_and_read(spark, merge_popularity(f.state("popularity_state"), s["movies"], s["ratings"], run_ts),
                            f"{base}/gold/movie_popularity")
    merged = merge_top_by_genre(f.state("genre_top_state"), pop, s["movies"], s["ratings"], run_ts)
    return _publish_and_read(spark, merged, f"{base}/gold/top_movies_by_genre")


def top_directors_merge_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Merge popularity, then upsert the top 5 directors into the stored table."""
    f = StrictFrames(spark, root, run_ts)
    base = new_run_dir(spark, "strict")
    s = _stored_silver(spark, f, base, ("movies", "ratings", "cast_crew"))
    pop = _publish_and_read(spark, merge_popularity(f.state("popularity_state"), s["movies"], s["ratings"], run_ts),
                            f"{base}/gold/movie_popularity")
    merged = merge_directors(f.state("director_state"), pop, s["movies"], s["cast_crew"], run_ts)
    return _publish_and_read(spark, merged, f"{base}/gold/director_analytics")


def rating_ranking_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild the rating ranking per genre in full (a new version each run)."""
    f = StrictFrames(spark, root, run_ts)
    return _publish_and_read(spark, rating_ranking(f.movies, f.ratings),
                             f"{new_run_dir(spark, 'strict')}/gold/top_movies_by_rating")


def rating_ranking_preview_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS,
                               n: int = 5) -> DataFrame:
    """The first ``n`` rows of the rating ranking by genre, then rank."""
    ranking = rating_ranking_job(spark, root, run_ts)
    return top_k(ranking, [F.col("genre").asc(), F.col("rank").asc()], n)


def merge_rerun_job(spark: SparkSession, root: str, first_ts: _dt.datetime = DEFAULT_RUN_TS,
                    second_ts: _dt.datetime = _dt.datetime(2027, 1, 11)) -> DataFrame:
    """Merge popularity twice on the same inputs, as after a restart; return the
    table after the second run (each run publishes a new version)."""
    base = new_run_dir(spark, "strict")
    table = f"{base}/gold/movie_popularity"
    first = StrictFrames(spark, root, first_ts)
    s = _stored_silver(spark, first, base, ("movies", "ratings"))
    publish_version(merge_popularity(first.state("popularity_state"), s["movies"], s["ratings"], first_ts), table)
    publish_version(merge_popularity(read_latest(spark, table), s["movies"], s["ratings"], second_ts), table)
    return read_latest(spark, table)
