"""Learning jobs: predict a movie's rating, and suggest genres for movies without any.

Both hold out a fixed share of movies chosen by a hash of the title id before
training, store what they learned, and report held-out quality beside a
baseline that ignores the features.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.rank import top_n_per_group
from reelhouse.plans.lenient import DATE, LenientFrames
from reelhouse.schemas import DEFAULT_RUN_DATE
from reelhouse.session import new_run_dir

HOLDOUT_SHARE = 0.2
# Candidate weights of the overall genre shares in genre suggestions.
PRIOR_WEIGHTS = (0.0, 1.0, 3.0, 10.0, 100.0)
SPLIT_SEED = 20270109


def held_out(key: str, share: float = HOLDOUT_SHARE, seed: int = SPLIT_SEED) -> Column:
    """True for a fixed ``share`` of keys, from a seeded 64-bit hash of the key."""
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(0xFFFFFFFF))).cast("double") / F.lit(4294967296.0)
    return u < F.lit(share)


# ---------------------------------------------------------------- rating regression

def rating_examples(pop: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies with a rating from 0 to 10 and their catalogue features."""
    j = (pop.select("movie_id", "year", "numVotes", "genres", DATE)
         .join(movies.select(F.col("tconst").alias("movie_id"), "runtimeMinutes", "isAdult", DATE),
               ["movie_id", DATE])
         .join(ratings.select(F.col("tconst").alias("movie_id"), "averageRating", DATE), ["movie_id", DATE])
         .where(F.col("averageRating").between(0, 10)))
    return j.select(
        F.col("movie_id").alias("tconst"),
        F.col("averageRating").alias("label"),
        F.col("year").cast("double").alias("year"),
        F.col("runtimeMinutes").cast("double").alias("runtime"),
        F.coalesce((F.col("isAdult") == "1").cast("double"), F.lit(0.0)).alias("adult"),
        F.log10(F.coalesce(F.col("numVotes"), F.lit(0)) + F.lit(1)).alias("log_votes"),
        F.coalesce(F.array_distinct("genres"), F.array().cast("array<string>")).alias("genre_list"),
        held_out("movie_id").alias("held_out"))


def rating_model(folds: int = 5) -> CrossValidator:
    """Imputed numbers, genre indicators and a linear model whose ridge penalty is
    chosen by cross-validation on fixed hash folds; the largest penalty reduces
    the model to the mean rating, which wins when the features carry no signal."""
    imputer = Imputer(inputCols=["year", "runtime"], outputCols=["year_f", "runtime_f"], strategy="median")
    genres = CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, minDF=1.0, vocabSize=1 << 30)
    features = VectorAssembler(inputCols=["year_f", "runtime_f", "adult", "log_votes", "genre_vec"],
                               outputCol="features", handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0)
    pipeline = Pipeline(stages=[imputer, genres, features, lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.1, 1.0, 10.0, 100.0, 1e6]).build()
    return CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"),
                          numFolds=folds, foldCol="fold", seed=SPLIT_SEED)


def fit_rating_model(examples: DataFrame):
    """Fit on the training movies; returns the fitted model and the predictions
    for every example clipped to [0, 10]."""
    folds = 5
    fold = F.pmod(F.xxhash64(F.lit(SPLIT_SEED + 2), F.col("tconst")), F.lit(folds)).cast("int")
    train = examples.where(~F.col("held_out")).withColumn("fold", fold)
    model = rating_model(folds).fit(train)
    scored = model.transform(examples).withColumn(
        "predicted_rating", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0)))
    return model, scored


def rating_quality(scored: DataFrame) -> DataFrame:
    """Held-out RMSE of the model and of predicting the mean training label.

    The baseline's mean squared error is the held-out variance plus the squared
    gap between held-out and training means, so two aggregates suffice.
    """
    train = scored.where(~F.col("held_out")).agg(F.avg("label").alias("m")).first()
    test = scored.where(F.col("held_out")).agg(
        F.avg(F.pow(F.col("predicted_rating") - F.col("label"), 2)).alias("mse"),
        F.var_pop("label").alias("var"), F.avg("label").alias("mean"), F.count(F.lit(1)).alias("n")).first()
    baseline = (test.var + (test.mean - train.m) ** 2) ** 0.5 if test.n else None
    rmse = test.mse ** 0.5 if test.n else None
    return scored.sparkSession.createDataFrame(
        [(rmse, baseline, test.n)], "rmse double, baseline_rmse double, held_out_rows long")


def rating_regression_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Train, store the model and the held-out report, return one prediction per movie."""
    f = LenientFrames(spark, root, run_date)
    examples = rating_examples(f.popularity, f.movies, f.ratings).persist()
    model, scored = fit_rating_model(examples)
    base = new_run_dir(spark, "rating_regression")
    model.bestModel.write().overwrite().save(f"{base}/model")
    rating_quality(scored).write.mode("overwrite").parquet(f"{base}/quality")
    out = scored.select("tconst", "predicted_rating", "held_out")
    out.write.mode("overwrite").parquet(f"{base}/predictions")
    examples.unpersist()
    return spark.read.parquet(f"{base}/predictions")


# ---------------------------------------------------------------- genre suggestions

def movie_genres(movies: DataFrame) -> DataFrame:
    """Known genres per movie (the 'Unknown' placeholder and '' are not genres)."""
    return (movies.select("tconst", F.explode(F.array_distinct("genres")).alias("genre"))
            .where((F.col("genre") != "Unknown") & (F.col("genre") != "")))


def person_genre_weights(cast_crew: DataFrame, known: DataFrame) -> DataFrame:
    """Each person's genre profile: the share of their known-genre movies in each
    genre, so every person has the same total vote whatever their credit count."""
    credits = cast_crew.select(F.col("movie_id").alias("tconst"), "person_id")
    per_person_genre = credits.join(known, "tconst").groupBy("person_id", "genre").agg(
        F.count(F.lit(1)).alias("n"))
    movies_per_person = credits.join(known.select("tconst").distinct(), "tconst").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("movies"))
    return per_person_genre.join(movies_per_person, "person_id").select(
        "person_id", "genre", (F.col("n") / F.col("movies")).alias("w"))


def genre_prior(known: DataFrame) -> DataFrame:
    """Share of known-genre movies listing each genre."""
    total = known.select("tconst").distinct().count()
    return known.groupBy("genre").agg((F.count(F.lit(1)) / F.lit(max(total, 1))).alias("prior"))


def genre_votes(targets: DataFrame, cast_crew: DataFrame, weights: DataFrame) -> DataFrame:
    """Summed genre profiles of the people of each target movie."""
    credits = cast_crew.select(F.col("movie_id").alias("tconst"), "person_id")
    return (targets.select("tconst").join(credits, "tconst").join(weights, "person_id")
            .groupBy("tconst", "genre").agg(F.sum("w").alias("votes")))


def suggest_genres(targets: DataFrame, cast_crew: DataFrame, weights: DataFrame, prior: DataFrame,
                   k: int = 3, prior_weight: float = 0.0) -> DataFrame:
    """Top ``k`` genres per target movie, by the votes of its people and the overall shares."""
    return rank_genres(targets, genre_votes(targets, cast_crew, weights), prior, k, prior_weight)


def rank_genres(targets: DataFrame, votes: DataFrame, prior: DataFrame, k: int = 3, prior_weight: float = 0.0) -> DataFrame:
    """Top ``k`` genres per target movie.

    The score of a genre is the summed genre profiles of the movie's people
    plus ``prior_weight`` times the genre's overall share, so a movie whose
    people say little falls back to the common genres. Equal scores are ordered
    by that share, so every movie gets suggestions, with any ``prior_weight``.
    """
    # The k most common genres (k short strings) are candidates for every movie.
    common = [r.genre for r in prior.orderBy(F.desc("prior"), "genre").limit(k).collect()]
    base = (targets.select("tconst").distinct()
            .select("tconst", F.explode(F.array(*[F.lit(g) for g in common])).alias("genre"))
            if common else None)
    cands = votes.select("tconst", "genre") if base is None else \
        votes.select("tconst", "genre").unionByName(base).distinct()
    scores = (cands.join(votes, ["tconst", "genre"], "left").join(prior, "genre", "left")
              .select("tconst", "genre", (F.coalesce("votes", F.lit(0.0))
                                          + F.lit(prior_weight) * F.coalesce("prior", F.lit(0.0))).alias("score"), "prior"))
    top = top_n_per_group(scores, ["tconst"], [F.col("score").desc(), F.col("prior").desc(), F.col("genre").asc()], k, rank_col="rank")
    return top.select("tconst", "genre", "score", "rank")


def first_choice_hit_rate(suggestions: DataFrame, truth: DataFrame) -> float:
    """Share of movies in ``truth`` whose first suggestion is one of their genres."""
    first = suggestions.where(F.col("rank") == 1).select("tconst", F.col("genre"))
    hits = first.join(truth, ["tconst", "genre"]).select("tconst").distinct().count()
    total = truth.select("tconst").distinct().count()
    return hits / total if total else 0.0


def genre_suggestion_quality(suggestions: DataFrame, truth: DataFrame, popular: list[str]) -> DataFrame:
    """Share of held-out movies whose first suggestion is one of their genres,
    beside the same share for always suggesting the most common genre."""
    total = truth.select("tconst").distinct().count()
    base = truth.where(F.col("genre") == (popular[0] if popular else None)).select("tconst").distinct().count()
    return suggestions.sparkSession.createDataFrame(
        [(total, first_choice_hit_rate(suggestions, truth), base / total if total else 0.0)],
        "held_out_movies long, hit_rate double, baseline_hit_rate double")


SUGGESTION_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("suggested_genres", T.ArrayType(T.StringType())),
    T.StructField("top_score", T.DoubleType()),
])


def missing_genre_classifier_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE,
                                 k: int = 3) -> DataFrame:
    """Suggest up to ``k`` genres for each movie whose genre list is missing.

    Profiles come from the people credited on movies with known genres; a
    held-out share of those movies is hidden while profiling and scored
    against its real genres, and the report is stored with the profiles.
    """
    f = LenientFrames(spark, root, run_date)
    base = new_run_dir(spark, "genre_suggestions")

    def stored(df: DataFrame, name: str) -> DataFrame:
        """What several steps read is computed once."""
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    movies = stored(f.movies.select("tconst", "genres"), "movies")
    missing = movies.where(F.col("genres") == F.array(F.lit("Unknown"))).select("tconst")
    known = movie_genres(movies)
    held = known.where(held_out("tconst"))
    train = known.where(~held_out("tconst"))
    cast = stored(f.cast_crew.select("movie_id", "person_id"), "credits")

    # Choose the prior weight on a validation share of the training movies.
    valid = train.where(held_out("tconst", seed=SPLIT_SEED + 1))
    fit = train.where(~held_out("tconst", seed=SPLIT_SEED + 1))
    fit_prior = genre_prior(fit).persist()
    targets = valid.select("tconst").distinct()
    votes = stored(genre_votes(targets, cast, person_genre_weights(cast, fit)), "validation_votes")
    best_weight = max(PRIOR_WEIGHTS, key=lambda w: first_choice_hit_rate(rank_genres(targets, votes, fit_prior, k, w), valid))
    fit_prior.unpersist()

    weights = person_genre_weights(cast, train)
    weights.write.mode("overwrite").parquet(f"{base}/person_genre_profiles")
    weights = spark.read.parquet(f"{base}/person_genre_profiles")
    prior = genre_prior(train).persist()
    popular = [r.genre for r in prior.orderBy(F.desc("prior"), "genre").limit(1).collect()]
    held_suggestions = suggest_genres(held.select("tconst").distinct(), cast, weights, prior, k, best_weight)
    (genre_suggestion_quality(held_suggestions, held, popular).withColumn("prior_weight", F.lit(best_weight))
     .write.mode("overwrite").parquet(f"{base}/quality"))
    s = suggest_genres(missing, cast, weights, prior, k, best_weight)
    out = s.groupBy("tconst").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "genre"))), lambda x: x["genre"])
        .alias("suggested_genres"),
        F.max("score").alias("top_score"))
    out.write.mode("overwrite").parquet(f"{base}/suggestions")
    prior.unpersist()
    return spark.read.schema(SUGGESTION_SCHEMA).parquet(f"{base}/suggestions")
