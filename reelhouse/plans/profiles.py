"""Both rule sets side by side, and movies as documents.

``profile_reconciliation`` explains per movie where the lenient and the strict rules
disagree; ``movie_documents`` nests a movie's rating and credits in one row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.join import splittable_join
from reelhouse.plans import lenient, strict
from reelhouse.schemas import DEFAULT_RUN_DATE
from reelhouse.sources.raw import read_raw

DATE = lenient.DATE


def reconcile_profiles(lenient_movies: DataFrame, lenient_ratings: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per movie that either rule set scores: both ratings, the outcome, and the strict rules that a lenient-only movie breaks.

    The broken rules come from the pass that also decides which rows strict silver keeps. A movie without a raw row
    typed exactly 'movie' breaks 'type' alone among the title rules; one without a rating row breaks both rating rules.
    """
    movies, rated = strict.judged_movies(titles), strict.judged_ratings(ratings)
    soft = lenient_movies.select("tconst", DATE).join(lenient_ratings, ["tconst", DATE]).select(
        F.col("tconst").alias("movie_id"), F.col("averageRating").alias("lenient_rating"), F.col("numVotes").alias("lenient_votes"), F.lit(True).alias("soft"))
    hard = movies.select("movie_id", F.col("broken").alias("broken_title")).join(rated.select(
        "movie_id", F.col("average_rating").alias("strict_rating"), F.col("num_votes").alias("strict_votes"), F.col("broken").alias("broken_rating")), "movie_id", "full")
    both = soft.join(hard, "movie_id", "full")
    passes = F.coalesce((F.size("broken_title") == 0) & (F.size("broken_rating") == 0), F.lit(False))
    equal = F.col("lenient_rating").eqNullSafe(F.col("strict_rating")) & F.col("lenient_votes").eqNullSafe(F.col("strict_votes"))
    failures = F.concat(F.coalesce("broken_title", F.array(F.lit("type"))), F.coalesce("broken_rating", F.array(*map(F.lit, strict.RATING_RULES))))
    outcome = F.when(~passes, "lenient_only").when(F.col("soft").isNull(), "strict_only").when(equal, "same").otherwise("differs")
    return both.where(F.col("soft") | passes).select(
        "movie_id", outcome.alias("outcome"), F.when(~passes, failures).alias("strict_failures"), "lenient_rating", "lenient_votes",
        F.when(passes, F.col("strict_rating")).alias("strict_rating"), F.when(passes, F.col("strict_votes")).alias("strict_votes"))


def movie_documents(movies: DataFrame, ratings: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Each movie with its rating, score and all credits, sorted by their position with missing positions last.

    Every credit stands in exactly one list, also one of an unknown person; a movie without credits has an empty list.
    """
    people = names.select("nconst", F.col("primaryName").alias("person_name"), DATE)
    wanted = principals.join(movies.select("tconst", DATE), ["tconst", DATE], "left_semi")
    credit = F.struct("ordering", F.col("nconst").alias("person_id"), "person_name", "category", "characters")
    lists = splittable_join(wanted, people, ["nconst", DATE], "left").groupBy("tconst", DATE).agg(F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("ordering").isNull().alias("last"), "ordering", credit.alias("credit")))),
        lambda c: c["credit"]).alias("credits"))
    none = F.array().cast(lists.schema["credits"].dataType)
    joined = movies.join(ratings, ["tconst", DATE], "left").join(lists, ["tconst", DATE], "left")
    return joined.select(
        F.col("tconst").alias("movie_id"), F.col("primaryTitle").alias("title"), F.col("startYear").alias("year"),
        F.col("runtimeMinutes").alias("runtime_minutes"), "genres", F.col("averageRating").alias("average_rating"),
        F.col("numVotes").alias("num_votes"), lenient.log_weighted_score("averageRating", "numVotes").alias("popularity_score"),
        F.coalesce("credits", none).alias("credits"))


# ---------------------------------------------------------------- jobs

def profile_reconciliation_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Where the lenient and the strict rules agree and differ, per movie."""
    f = lenient.LenientFrames(spark, root, run_date)
    return reconcile_profiles(f.movies, f.ratings, read_raw(spark, root, "title_basics"), read_raw(spark, root, "title_ratings"))


def movie_documents_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One document for each movie since 2000."""
    f = lenient.LenientFrames(spark, root, run_date)
    return movie_documents(f.movies, f.ratings, f.principals, f.names)
