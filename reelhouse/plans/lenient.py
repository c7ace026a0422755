"""The lenient profile: dated bronze snapshots, cleaned silver, scored gold.

Lenient keeps NULLs, silently drops rows it cannot use and stores every layer
partitioned by ``ingestion_date``. All joins, deduplication, groups and
rankings include the date, so a table holding several dates never mixes them.

The dataset functions take and return DataFrames; the ``*_job`` functions read
a folder of raw tables, run one dataset for a run date, store it where the
dataset is stored in a real run, and return what was stored for that date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.scalars import log_weighted_score, split_with_default
from reelhouse.operators.clean import clean_table
from reelhouse.operators.dedup import keep_best_per_key
from reelhouse.operators.join import splittable_join
from reelhouse.operators.rank import top_n_per_group
from reelhouse.schemas import DEFAULT_RUN_DATE, RAW_COLUMNS
from reelhouse.session import new_run_dir
from reelhouse.sources.raw import read_raw
from reelhouse.sources.tables import export_csv, read_snapshot, write_snapshot

DATE = "ingestion_date"
MIN_VOTES = 5000
TOP_PER_GENRE = 10
TOP_DIRECTORS = 5
MIN_DIRECTOR_MOVIES = 3


# ---------------------------------------------------------------- bronze

def stamp_date(df: DataFrame, run_date: _dt.date) -> DataFrame:
    """Tag every row with the run date."""
    return df.withColumn(DATE, F.lit(run_date).cast("date"))


def bronze_from_raw(spark: SparkSession, root: str, table: str, run_date: _dt.date) -> DataFrame:
    """A raw table as the bronze snapshot of ``run_date`` (no landing step)."""
    return stamp_date(read_raw(spark, root, table), run_date)


# ---------------------------------------------------------------- silver

def silver_movies(bronze_titles: DataFrame) -> DataFrame:
    """Cleaned titles, most complete row per id, movies from 2000 on.

    ``genres`` becomes a list split on ',' with tokens kept as they are; a
    missing list becomes ``['Unknown']``. NULL and zero runtimes stay.
    """
    cleaned = clean_table(bronze_titles, ["tconst"], int_cols=["startYear", "runtimeMinutes"])
    movies = cleaned.where((F.col("titleType") == "movie") & (F.col("startYear") >= 2000))
    cols = [split_with_default("genres").alias("genres") if c == "genres" else F.col(c)
            for c in RAW_COLUMNS["title_basics"]]
    return movies.select(*cols, F.col(DATE))


def silver_ratings(bronze_ratings: DataFrame) -> DataFrame:
    """Cleaned ratings: double rating, int votes, negatives dropped, no upper bound."""
    cleaned = clean_table(bronze_ratings, ["tconst"], int_cols=["numVotes"], double_cols=["averageRating"])
    return cleaned.select("tconst", "averageRating", "numVotes", DATE)


def silver_principals(bronze_principals: DataFrame) -> DataFrame:
    """Cleaned credits with an int ``ordering``; one row per title and position."""
    cleaned = clean_table(bronze_principals, ["tconst", "ordering"], int_cols=["ordering"])
    return cleaned.select(*RAW_COLUMNS["title_principals"], DATE)


def silver_names(bronze_names: DataFrame) -> DataFrame:
    """Cleaned people, most complete row per id; no type conversions."""
    cleaned = clean_table(bronze_names, ["nconst"])
    return cleaned.select(*RAW_COLUMNS["name_basics"], DATE)


def silver_cast_crew(principals: DataFrame, names: DataFrame) -> DataFrame:
    """Credits of known people, one row per title and person.

    A person holding several credits on one title keeps the role 'director'
    if any, else the smallest role, NULL last. The role is chosen before the join,
    so that the credits of one busy person are not gathered for it.
    """
    credits = principals.select(F.col("tconst").alias("movie_id"), F.col("nconst").alias("person_id"),
                                F.col("category").alias("role"), DATE)
    people = names.select(F.col("nconst").alias("person_id"), F.col("primaryName").alias("person_name"), DATE)
    is_director = F.coalesce(F.col("role") == "director", F.lit(False))
    best = keep_best_per_key(credits, ["movie_id", "person_id", DATE],
                             [is_director.desc(), F.col("role").asc_nulls_last()], deal_by=["movie_id", "person_id"])
    return splittable_join(best, people, ["person_id", DATE]).select("movie_id", "person_id", "person_name", "role", DATE)


# ---------------------------------------------------------------- gold

def popularity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each movie with a rating, scored ``averageRating * log10(numVotes)``.

    Unrounded; NULL when a value is missing or there are no votes. No vote floor.
    """
    r = ratings.select("tconst", "averageRating", "numVotes", DATE)
    j = movies.join(r, ["tconst", DATE], "inner")
    return j.select(
        F.col("tconst").alias("movie_id"),
        F.col("primaryTitle").alias("title"),
        F.col("startYear").alias("year"),
        log_weighted_score("averageRating", "numVotes").alias("popularity_score"),
        F.col("numVotes"),
        F.col("genres"),
        F.col(DATE),
    )


def popularity_min_votes(pop: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """The older popularity variant: only movies with at least ``min_votes`` votes."""
    return pop.where(F.col("numVotes") >= min_votes)


def top_by_genre(pop: DataFrame, n: int = TOP_PER_GENRE, min_votes: int = MIN_VOTES) -> DataFrame:
    """Best ``n`` movies per genre element by score (NULLs last, ties by id).

    One row per element of the genre list, so a genre listed twice on a movie
    gives two rows. Only movies with at least ``min_votes`` votes compete.
    """
    exploded = (pop.where(F.col("numVotes") >= min_votes)
                .select(*pop.columns, F.explode("genres").alias("genre")))
    return top_n_per_group(exploded, ["genre", DATE],
                           [F.col("popularity_score").desc_nulls_last(), F.col("movie_id").asc()], n)


def people_stats(cast_crew: DataFrame, pop: DataFrame, roles: list[str]) -> DataFrame:
    """Mean score (NULLs skipped) and joined-row count per person in ``roles``."""
    credits = cast_crew.where(F.col("role").isin(roles)).select("movie_id", "person_id", "person_name", DATE)
    j = credits.join(pop.select("movie_id", "popularity_score", DATE), ["movie_id", DATE], "inner")
    return (j.groupBy("person_id", "person_name", DATE)
            .agg(F.avg("popularity_score").alias("avg_popularity"), F.count(F.lit(1)).alias("movie_count"))
            .select("person_id", "person_name", "avg_popularity", "movie_count", DATE))


def director_stats(cast_crew: DataFrame, pop: DataFrame) -> DataFrame:
    """Mean popularity and movie count per director, before any cut-off."""
    return people_stats(cast_crew, pop, ["director"])


def top_people(stats: DataFrame, k: int, min_movies: int = MIN_DIRECTOR_MOVIES) -> DataFrame:
    """Best ``k`` people per date by mean score among those with enough movies."""
    eligible = stats.where(F.col("movie_count") >= min_movies)
    return top_n_per_group(eligible, [DATE], [F.col("avg_popularity").desc_nulls_last(),
                                              F.col("person_id").asc()], k)


def top_directors(cast_crew: DataFrame, pop: DataFrame, k: int = TOP_DIRECTORS,
                  min_movies: int = MIN_DIRECTOR_MOVIES) -> DataFrame:
    """Top directors by mean popularity among those with at least ``min_movies``."""
    return top_people(director_stats(cast_crew, pop), k, min_movies)


def top_actors(cast_crew: DataFrame, pop: DataFrame, k: int = 10, min_movies: int = 3) -> DataFrame:
    """Top performers (actors and actresses) by mean movie popularity."""
    stats = people_stats(cast_crew, pop, ["actor", "actress"])
    return top_people(stats, k, min_movies).drop(DATE)


# ---------------------------------------------------------------- a dated run in memory

class LenientFrames:
    """Lazily built lenient frames for one run date, read straight from raw tables."""

    def __init__(self, spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE):
        self.spark, self.root, self.run_date = spark, root, run_date
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def bronze(self, table: str) -> DataFrame:
        return bronze_from_raw(self.spark, self.root, table, self.run_date)

    @property
    def movies(self) -> DataFrame:
        return self._get("movies", lambda: silver_movies(self.bronze("title_basics")))

    @property
    def ratings(self) -> DataFrame:
        return self._get("ratings", lambda: silver_ratings(self.bronze("title_ratings")))

    @property
    def principals(self) -> DataFrame:
        return self._get("principals", lambda: silver_principals(self.bronze("title_principals")))

    @property
    def names(self) -> DataFrame:
        return self._get("names", lambda: silver_names(self.bronze("name_basics")))

    @property
    def cast_crew(self) -> DataFrame:
        return self._get("cast_crew", lambda: silver_cast_crew(self.principals, self.names))

    @property
    def directors(self) -> DataFrame:
        """The directors among cast and crew. One such credit decides a person's role, so the others are left out first."""
        return self._get("directors", lambda: silver_cast_crew(self.principals.where(F.col("category") == "director"), self.names))

    @property
    def popularity(self) -> DataFrame:
        return self._get("popularity", lambda: popularity(self.movies, self.ratings))


# ---------------------------------------------------------------- jobs

def _store_and_read(spark: SparkSession, df: DataFrame, job: str, table: str, run_date: _dt.date) -> DataFrame:
    path = f"{new_run_dir(spark, job)}/{table}"
    write_snapshot(df, path)
    return read_snapshot(spark, path, schema=df.schema, run_date=run_date).select(*df.columns)


def silver_movies_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver movies of ``run_date``, stored partitioned by date."""
    f = LenientFrames(spark, root, run_date)
    return _store_and_read(spark, f.movies, "silver", "movies", run_date)


def silver_ratings_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver ratings of ``run_date``, stored partitioned by date."""
    f = LenientFrames(spark, root, run_date)
    return _store_and_read(spark, f.ratings, "silver", "ratings", run_date)


def silver_principals_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver credits of ``run_date``, stored partitioned by date."""
    f = LenientFrames(spark, root, run_date)
    return _store_and_read(spark, f.principals, "silver", "principals", run_date)


def silver_names_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver people of ``run_date``, stored partitioned by date."""
    f = LenientFrames(spark, root, run_date)
    return _store_and_read(spark, f.names, "silver", "names", run_date)


def silver_cast_crew_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver cast and crew of ``run_date``, stored partitioned by date."""
    f = LenientFrames(spark, root, run_date)
    return _store_and_read(spark, f.cast_crew, "silver", "cast_crew", run_date)


def popularity_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Gold popularity of ``run_date``, stored partitioned by date."""
    f = LenientFrames(spark, root, run_date)
    return _store_and_read(spark, f.popularity, "gold", "popularity", run_date)


def popularity_min_votes_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Popularity restricted to movies with at least 5,000 votes."""
    return popularity_min_votes(LenientFrames(spark, root, run_date).popularity)


def top_by_genre_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Gold top 10 movies per genre of ``run_date``, stored partitioned by date."""
    f = LenientFrames(spark, root, run_date)
    return _store_and_read(spark, top_by_genre(f.popularity), "gold", "top_by_genre", run_date)


def top_by_genre_frame(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Top 10 movies per genre of ``run_date`` as a lazy plan (nothing stored)."""
    return top_by_genre(LenientFrames(spark, root, run_date).popularity)


def director_stats_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Mean popularity and movie count per director of ``run_date``."""
    f = LenientFrames(spark, root, run_date)
    return director_stats(f.directors, f.popularity)


def top_directors_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Gold top 5 directors of ``run_date``, stored partitioned by date."""
    f = LenientFrames(spark, root, run_date)
    return _store_and_read(spark, top_directors(f.directors, f.popularity), "gold", "top_directors", run_date)


def top_directors_min_votes_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Top 5 directors computed over the 5,000-vote popularity variant."""
    f = LenientFrames(spark, root, run_date)
    return top_directors(f.directors, popularity_min_votes(f.popularity))


def top_actors_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Top 10 actors and actresses by mean popularity with at least three movies."""
    f = LenientFrames(spark, root, run_date)
    return top_actors(f.cast_crew, f.popularity)


def _export_job(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    from reelhouse.sources.tables import flatten_arrays, read_csv_export
    path = f"{new_run_dir(spark, 'export')}/{name}.csv"
    export_csv(df, path)
    flat_schema = flatten_arrays(df).schema
    return read_csv_export(spark, path, flat_schema)


def popularity_csv_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Export popularity of ``run_date`` as one CSV file and read it back."""
    return _export_job(spark, LenientFrames(spark, root, run_date).popularity, "popularity")


def top_by_genre_csv_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Export the top movies per genre of ``run_date`` as one CSV file and read it back."""
    return _export_job(spark, top_by_genre(LenientFrames(spark, root, run_date).popularity), "top_by_genre")


def top_directors_csv_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Export the top directors of ``run_date`` as one CSV file and read it back."""
    f = LenientFrames(spark, root, run_date)
    return _export_job(spark, top_directors(f.directors, f.popularity), "top_directors")
