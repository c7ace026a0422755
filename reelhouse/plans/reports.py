"""Catalogue reports over the raw, lenient and strict tables.

Each ``*_report`` function takes DataFrames; the ``*_job`` functions take a
folder of raw tables and a run date or timestamp.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.scalars import split_tokens
from reelhouse.operators import quality
from reelhouse.plans.lenient import DATE, LenientFrames
from reelhouse.plans.strict import StrictFrames, genre_tokens
from reelhouse.schemas import DEFAULT_RUN_DATE, DEFAULT_RUN_TS, MARKER, RAW_COLUMNS, RAW_KEYS
from reelhouse.sources.raw import read_raw

RAW_TABLES = list(RAW_COLUMNS)


def _distinct_genres(movies: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per movie and distinct element of its lenient genre list."""
    g = F.explode(F.array_distinct("genres")).alias("genre")
    out = movies.select(*[c for c in movies.columns if c != "genres"], g)
    return out if keep_empty else out.where(F.col("genre") != "")


# ---------------------------------------------------------------- lenient-based reports

def genre_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: movies listing it, how many are rated, mean rating, total votes."""
    per_genre = _distinct_genres(movies.select("tconst", "genres", DATE))
    j = per_genre.join(ratings.select("tconst", "averageRating", "numVotes", DATE), ["tconst", DATE], "left")
    return j.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("averageRating").alias("rated_movies"),
        F.avg("averageRating").alias("avg_rating"),
        F.coalesce(F.sum("numVotes"), F.lit(0)).cast("bigint").alias("total_votes"))


def year_genre_popularity(pop: DataFrame) -> DataFrame:
    """Per release year and genre: movies, mean and best score."""
    per_genre = _distinct_genres(pop.select("movie_id", "year", "popularity_score", "genres"))
    return per_genre.groupBy("year", "genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("popularity_score").alias("avg_popularity"),
        F.max("popularity_score").alias("max_popularity"))


def genre_pairs(movies: DataFrame) -> DataFrame:
    """Unordered pairs of different genres listed together, with movie counts.

    A movie's list is short, so its pairs are formed from its own array (no
    join between movies)."""
    arr = F.array_sort(F.filter(F.array_distinct("genres"), lambda g: g != ""))
    lists = movies.select(arr.alias("g"))
    pairs = lists.select(F.posexplode("g").alias("i", "genre_a"), "g").select(
        "genre_a", F.explode(F.slice("g", F.col("i") + 2, F.size("g"))).alias("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("movies"))


def director_best_movie(cast_crew: DataFrame, pop: DataFrame) -> DataFrame:
    """Each director's best-scoring movie (ties by id) and number of scored movies."""
    j = (cast_crew.where(F.col("role") == "director").select("movie_id", "person_id", DATE)
         .join(pop.where(F.col("popularity_score").isNotNull())
               .select("movie_id", "title", "popularity_score", DATE), ["movie_id", DATE], "inner"))
    best = F.min(F.struct((-F.col("popularity_score")).alias("k"), F.col("movie_id"), F.col("title"),
                          F.col("popularity_score")))
    g = j.groupBy("person_id").agg(best.alias("b"), F.count(F.lit(1)).alias("scored_movies"))
    return g.select("person_id", F.col("b.movie_id").alias("movie_id"), F.col("b.title").alias("title"),
                    F.col("b.popularity_score").alias("popularity_score"), "scored_movies")


def director_genre_affinity(cast_crew: DataFrame, movies: DataFrame) -> DataFrame:
    """Each director's most frequent genre (ties to the smallest), its count and
    the director's number of movies."""
    dm = (cast_crew.where(F.col("role") == "director").select("movie_id", "person_id", DATE)
          .join(movies.select(F.col("tconst").alias("movie_id"), "genres", DATE), ["movie_id", DATE], "inner"))
    per_director = dm.groupBy("person_id").agg(F.count_distinct("movie_id").alias("movies"))
    counts = (_distinct_genres(dm, keep_empty=False).groupBy("person_id", "genre")
              .agg(F.count_distinct("movie_id").alias("n")))
    best = counts.groupBy("person_id").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("genre"),
                                                          F.col("n"))).alias("b"))
    return best.join(per_director, "person_id").select(
        "person_id", F.col("b.genre").alias("top_genre"), F.col("b.n").alias("genre_movies"), "movies")


def person_career_span(cast_crew: DataFrame, movies: DataFrame) -> DataFrame:
    """Per person: first and last start year and number of movies from 2000 on."""
    j = cast_crew.select("movie_id", "person_id", "person_name", DATE).join(
        movies.select(F.col("tconst").alias("movie_id"), "startYear", DATE), ["movie_id", DATE], "inner")
    return j.groupBy("person_id", "person_name").agg(
        F.min("startYear").alias("first_year"), F.max("startYear").alias("last_year"),
        F.count_distinct("movie_id").alias("movies"))


def person_credit_counts(principals: DataFrame) -> DataFrame:
    """Credits and distinct titles per person and category (NULLs are values)."""
    return principals.groupBy("nconst", "category").agg(
        F.count(F.lit(1)).alias("credits"), F.count_distinct("tconst").alias("titles"))


def title_credit_summary(principals: DataFrame) -> DataFrame:
    """Per title: credits, distinct people and directors, largest position and
    positions missing below it. Aggregated first per title and person, so no
    distinct-count expansion is needed."""
    per_person = principals.groupBy("tconst", "nconst").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("ordering").alias("max_ord"),
        F.count_if(F.col("ordering") >= 1).alias("positions"),
        F.max(F.coalesce(F.col("category") == "director", F.lit(False))).alias("is_director"))
    g = per_person.groupBy("tconst").agg(
        F.sum("n").alias("credits"),
        F.count("nconst").alias("people"),
        F.count_if(F.col("is_director") & F.col("nconst").isNotNull()).alias("directors"),
        F.max("max_ord").alias("max_ordering"),
        F.sum("positions").alias("positions"))
    missing = F.when(F.col("max_ordering").isNull(), F.lit(0)).otherwise(F.col("max_ordering") - F.col("positions"))
    return g.select("tconst", F.col("credits").cast("bigint"), "people", "directors",
                    F.col("max_ordering").cast("int"), missing.cast("bigint").alias("missing_positions"))


def actor_director_pairs(cast_crew: DataFrame, min_shared: int = 2) -> DataFrame:
    """Director and actor pairs sharing at least ``min_shared`` titles."""
    d = cast_crew.where(F.col("role") == "director").select("movie_id", F.col("person_id").alias("director_id"), DATE)
    a = cast_crew.where(F.col("role").isin("actor", "actress")).select(
        "movie_id", F.col("person_id").alias("actor_id"), DATE)
    j = d.join(a, ["movie_id", DATE], "inner").where(F.col("director_id") != F.col("actor_id"))
    return (j.groupBy("director_id", "actor_id").agg(F.count_distinct("movie_id").alias("shared_titles"))
            .where(F.col("shared_titles") >= min_shared))


def knownfor_unresolved(names: DataFrame, titles: DataFrame) -> DataFrame:
    """People whose known-for list names titles missing from the title dump."""
    tokens = names.select("nconst", F.explode(split_tokens("knownForTitles")).alias("token"))
    known = titles.select(F.col("tconst").alias("token")).distinct().withColumn("found", F.lit(True))
    j = tokens.join(known, "token", "left")
    g = j.groupBy("nconst").agg(F.count(F.lit(1)).alias("listed"),
                               F.count_if(F.col("found").isNull()).alias("unresolved"))
    return g.where(F.col("unresolved") > 0)


def profession_counts(names: DataFrame) -> DataFrame:
    """People per listed profession (tokens trimmed, empty dropped, case kept)."""
    tokens = names.select("nconst", F.explode(split_tokens("primaryProfession")).alias("profession"))
    return tokens.groupBy("profession").agg(F.count_distinct("nconst").alias("people"))


def namesake_report(names: DataFrame) -> DataFrame:
    """Names held by two or more distinct people."""
    return (names.where(F.col("primaryName").isNotNull())
            .groupBy(F.col("primaryName").alias("person_name"))
            .agg(F.count_distinct("nconst").alias("people"))
            .where(F.col("people") >= 2))


def vote_bucket_counts(ratings: DataFrame) -> DataFrame:
    """Rated titles per power of ten of their vote count, with the mean rating.

    The bucket is the number of digits of the vote count minus one (exact, no
    floating-point logarithm); titles without votes fall in a NULL bucket.
    """
    bucket = F.when(F.col("numVotes") >= 1, F.length(F.col("numVotes").cast("string")) - 1)
    return ratings.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("titles"), F.avg("averageRating").alias("avg_rating"))


def approx_distinct_people_per_genre(cast_crew: DataFrame, movies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct people credited per genre."""
    j = cast_crew.select("movie_id", "person_id", DATE).join(
        movies.select(F.col("tconst").alias("movie_id"), "genres", DATE), ["movie_id", DATE], "inner")
    return (_distinct_genres(j).groupBy("genre")
            .agg(F.approx_count_distinct("person_id", rsd).cast("double").alias("approx_people")))


# ---------------------------------------------------------------- strict-based reports

def runtime_by_genre(movies: DataFrame) -> DataFrame:
    """Runtime statistics per trimmed genre token of validated movies."""
    per_genre = genre_tokens(movies.select("movie_id", "runtime_minutes", "genres"), keep_empty=False)
    return per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"), F.avg("runtime_minutes").alias("avg_runtime"),
        F.min("runtime_minutes").alias("min_runtime"), F.max("runtime_minutes").alias("max_runtime"))


def approx_runtime_quantiles(movies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile runtime per genre (exact counts)."""
    per_genre = genre_tokens(movies.select("movie_id", "runtime_minutes", "genres"), keep_empty=False)
    q = F.percentile_approx("runtime_minutes", [0.5, 0.9], accuracy)
    return (per_genre.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"), q.alias("q"))
            .select("genre", "movies", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def null_marker_audit(strict_movies: DataFrame, lenient_movies: DataFrame, strict_crew: DataFrame,
                      lenient_names: DataFrame) -> DataFrame:
    """Values, marker-containing values and NULLs in four cleaned columns."""
    return (quality.marker_audit(strict_movies.select("genres"), "genres", "movies_strict.genres")
            .unionByName(quality.marker_audit(lenient_movies.select(F.explode("genres").alias("g")), "g",
                                              "movies_lenient.genres"))
            .unionByName(quality.marker_audit(strict_crew.select("person_name"), "person_name",
                                              "cast_crew_strict.person_name"))
            .unionByName(quality.marker_audit(lenient_names.select("primaryName"), "primaryName",
                                              "names_lenient.primaryName")))


# ---------------------------------------------------------------- raw reports

def title_type_decade_counts(titles: DataFrame) -> DataFrame:
    """Distinct titles per trimmed title type and decade of first release."""
    tt = F.trim("titleType")
    year = F.trim("startYear")
    decade = F.when(year.rlike(r"^[0-9]+\z"), (year.try_cast("int") / 10).cast("int") * 10)
    return (titles.select("tconst", F.when(tt != MARKER, tt).alias("title_type"), decade.alias("decade"))
            .groupBy("title_type", "decade").agg(F.count_distinct("tconst").alias("titles")))


def multi_role_credits(principals: DataFrame) -> DataFrame:
    """Title and person pairs credited in two or more distinct (trimmed) roles."""
    cat = F.trim("category")
    role = F.when((cat != MARKER) & (cat != ""), cat)
    per_role = (principals.select("tconst", "nconst", role.alias("role"))
                .groupBy("tconst", "nconst", "role").agg(F.count(F.lit(1)).alias("n")))
    g = per_role.groupBy("tconst", "nconst").agg(
        F.array_sort(F.collect_list("role")).alias("roles"), F.sum("n").cast("bigint").alias("credits"))
    return g.where(F.size("roles") >= 2)


def orphan_credit_report(principals: DataFrame, names: DataFrame) -> DataFrame:
    """Per unknown person id: orphan credits and distinct titles."""
    o = quality.orphans(principals.select("tconst", "nconst"), "nconst", names, "nconst")
    return o.groupBy(F.col("nconst").alias("person_id")).agg(
        F.count(F.lit(1)).alias("credits"), F.count_distinct("tconst").alias("titles"))


def orphan_rating_report(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per rating title id missing from the title dump: its number of rows."""
    o = quality.orphans(ratings.select("tconst"), "tconst", titles, "tconst")
    return o.groupBy("tconst").agg(F.count(F.lit(1)).alias("rating_rows"))


def approx_top_credited_people(principals: DataFrame, share: float = 0.005) -> DataFrame:
    """People holding at least ``share`` of all credit rows.

    Counts are exact: a partial count per task, one shuffle of those partial
    counts, and a filter against the total computed as a scalar subquery.
    """
    total = principals.select(F.count(F.lit(1))).scalar()
    counts = principals.where(F.col("nconst").isNotNull()).groupBy("nconst").agg(
        F.count(F.lit(1)).alias("approx_credits"))
    return counts.where(F.col("approx_credits") >= F.lit(share) * total)


def sample_titles(titles: DataFrame, fraction: float = 0.05, seed: int = 20270109) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (seeded)."""
    return titles.sample(withReplacement=False, fraction=fraction, seed=seed)


# ---------------------------------------------------------------- jobs

def _lf(spark, root, run_date):
    return LenientFrames(spark, root, run_date)


def genre_summary_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per genre of the run date's movies: movies, rated movies, mean rating, total votes."""
    f = _lf(spark, root, run_date)
    return genre_summary(f.movies, f.ratings)


def year_genre_popularity_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Popularity by release year and genre for the run date."""
    return year_genre_popularity(_lf(spark, root, run_date).popularity)


def genre_pairs_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Pairs of genres listed together on the run date's movies."""
    return genre_pairs(_lf(spark, root, run_date).movies)


def director_best_movie_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Each director's best-scoring movie of the run date."""
    f = _lf(spark, root, run_date)
    return director_best_movie(f.cast_crew, f.popularity)


def director_genre_affinity_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Each director's most frequent genre of the run date."""
    f = _lf(spark, root, run_date)
    return director_genre_affinity(f.cast_crew, f.movies)


def person_career_span_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """First and last year and movie count per credited person."""
    f = _lf(spark, root, run_date)
    return person_career_span(f.cast_crew, f.movies)


def person_credit_counts_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Credits and distinct titles per person and category."""
    return person_credit_counts(_lf(spark, root, run_date).principals)


def title_credit_summary_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Credits, people, directors and position gaps per title."""
    return title_credit_summary(_lf(spark, root, run_date).principals)


def actor_director_pairs_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Director and actor pairs sharing at least two titles."""
    return actor_director_pairs(_lf(spark, root, run_date).cast_crew)


def knownfor_unresolved_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """People whose known-for titles are missing from the title dump."""
    return knownfor_unresolved(_lf(spark, root, run_date).names, read_raw(spark, root, "title_basics"))


def profession_counts_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """People per listed profession."""
    return profession_counts(_lf(spark, root, run_date).names)


def namesake_report_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Names held by several distinct people."""
    return namesake_report(_lf(spark, root, run_date).names)


def vote_bucket_counts_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Rated titles per power of ten of their votes, with mean rating."""
    return vote_bucket_counts(_lf(spark, root, run_date).ratings)


def approx_distinct_people_per_genre_job(spark: SparkSession, root: str,
                                         run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Estimated distinct people credited per genre."""
    f = _lf(spark, root, run_date)
    return approx_distinct_people_per_genre(f.cast_crew, f.movies)


def runtime_by_genre_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Runtime statistics per genre of validated movies."""
    return runtime_by_genre(StrictFrames(spark, root, run_ts).movies)


def approx_runtime_quantiles_job(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Approximate median and 90th percentile runtime per genre."""
    return approx_runtime_quantiles(StrictFrames(spark, root, run_ts).movies)


def null_marker_audit_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE,
                          run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Marker and NULL counts in four cleaned columns."""
    s, lf = StrictFrames(spark, root, run_ts), _lf(spark, root, run_date)
    return null_marker_audit(s.movies, lf.movies, s.cast_crew, lf.names)


def title_type_decade_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles per title type and decade, from the raw dump."""
    return title_type_decade_counts(read_raw(spark, root, "title_basics"))


def multi_role_credits_job(spark: SparkSession, root: str) -> DataFrame:
    """Title and person pairs credited in two or more roles."""
    return multi_role_credits(read_raw(spark, root, "title_principals"))


def orphan_credit_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Credits whose person is missing from the people dump."""
    return orphan_credit_report(read_raw(spark, root, "title_principals"), read_raw(spark, root, "name_basics"))


def orphan_rating_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Ratings whose title is missing from the title dump."""
    return orphan_rating_report(read_raw(spark, root, "title_ratings"), read_raw(spark, root, "title_basics"))


def approx_top_credited_people_job(spark: SparkSession, root: str) -> DataFrame:
    """People holding at least half a percent of all credit rows."""
    return approx_top_credited_people(read_raw(spark, root, "title_principals"))


def sample_titles_job(spark: SparkSession, root: str) -> DataFrame:
    """Seeded sample taken on the file scan itself (no shuffle before it), whose
    row order is fixed, so a recomputed task draws the same rows."""
    return sample_titles(read_raw(spark, root, "title_basics"))


def raw_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Primary key check of the four raw tables, one row each."""
    out = None
    for t in RAW_TABLES:
        part = quality.key_check(read_raw(spark, root, t), RAW_KEYS[t], t)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_key_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated key of the four raw tables."""
    out = None
    for t in RAW_TABLES:
        part = quality.duplicate_keys(read_raw(spark, root, t), RAW_KEYS[t], t)
        out = part if out is None else out.unionByName(part)
    return out


def raw_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the four raw tables."""
    out = None
    for t in RAW_TABLES:
        part = quality.column_profile(read_raw(spark, root, t), t)
        out = part if out is None else out.unionByName(part)
    return out

