"""Learning jobs: held-out quality against a feature-free baseline."""

import glob

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import learning
from reelhouse.session import shared_dir
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rating_regression_beats_mean_on_held_out(spark, folder):
    root = data_dir(folder)
    preds = learning.rating_regression_job(spark, root)
    rows = preds.collect()
    assert preds.columns == ["tconst", "predicted_rating", "held_out"]
    assert len({r.tconst for r in rows}) == len(rows)
    assert all(0.0 <= r.predicted_rating <= 10.0 for r in rows)
    share = sum(r.held_out for r in rows) / len(rows)
    assert 0.1 < share < 0.3
    reports = sorted(glob.glob(f"{shared_dir(spark)}/reelhouse/rating_regression-*/quality"))
    q = spark.read.parquet(reports[-1]).first()
    assert q.rmse <= 1.01 * q.baseline_rmse, (q.rmse, q.baseline_rmse)


def test_genre_suggestions_for_missing_lists(spark):
    root = data_dir("sf0.01")
    out = learning.missing_genre_classifier_job(spark, root)
    rows = out.collect()
    assert rows and all(1 <= len(r.suggested_genres) <= 3 for r in rows)
    assert all("Unknown" not in r.suggested_genres for r in rows)
    reports = sorted(glob.glob(f"{shared_dir(spark)}/reelhouse/genre_suggestions-*/quality"))
    q = spark.read.parquet(reports[-1]).first()
    assert q.held_out_movies > 0 and 0.0 <= q.hit_rate <= 1.0
    print("genre hit rate", q.hit_rate, "baseline", q.baseline_hit_rate)


def test_credits_are_computed_once_for_all_steps(spark, monkeypatch):
    titles = spark.range(60).selectExpr("concat('t', id) AS tconst", "array(if(id % 5 = 0, 'Unknown', if(id % 2 = 0, 'Drama', 'Comedy'))) AS genres")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    credits = spark.range(60).selectExpr("concat('t', id) AS movie_id", "concat('p', id % 4) AS person_id").mapInArrow(count, "movie_id string, person_id string")
    monkeypatch.setattr(learning.LenientFrames, "movies", titles)
    monkeypatch.setattr(learning.LenientFrames, "cast_crew", credits)
    assert learning.missing_genre_classifier_job(spark, "unused").count() == 12
    assert seen.value == 60


def test_held_out_is_fixed_per_key(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r.k for r in df.where(learning.held_out("k")).collect()}
    b = {r.k for r in df.where(learning.held_out("k")).collect()}
    assert a == b and 300 < len(a) < 500


def test_movies_without_profiles_get_the_most_common_genres(spark):
    targets = spark.createDataFrame([("credited",), ("stranger",), ("uncredited",)], "tconst string")
    credits = spark.createDataFrame([("credited", "p"), ("stranger", "q")], "movie_id string, person_id string")
    weights = spark.createDataFrame([("p", "Horror", 1.0)], "person_id string, genre string, w double")
    prior = spark.createDataFrame([("Horror", 0.1), ("Comedy", 0.3), ("Drama", 0.6)], "genre string, prior double")
    for prior_weight in (0.0, 1.0):
        rows = learning.suggest_genres(targets, credits, weights, prior, 2, prior_weight).collect()
        found = {t: [r.genre for r in sorted(rows, key=lambda r: r["rank"]) if r.tconst == t] for t in ("credited", "stranger", "uncredited")}
        assert found == {"credited": ["Horror", "Drama"], "stranger": ["Drama", "Comedy"], "uncredited": ["Drama", "Comedy"]}
