"""Strict silver, reject log, metrics and gold upserts against expected-result SQL."""

import pytest

from reelhouse.plans import strict, strict_sql
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (strict.silver_movies_job, strict_sql.SILVER_MOVIES_STRICT_SQL),
    (strict.silver_ratings_job, strict_sql.SILVER_RATINGS_STRICT_SQL),
    (strict.silver_cast_crew_job, strict_sql.SILVER_CAST_CREW_STRICT_SQL),
    (strict.error_log_job, strict_sql.SILVER_ERROR_LOG_SQL),
    (strict.load_metrics_job, strict_sql.LOAD_METRICS_SQL),
    (strict.popularity_merge_job, strict_sql.POPULARITY_STRICT_MERGE_SQL),
    (strict.top_by_genre_merge_job, strict_sql.TOP_BY_GENRE_STRICT_MERGE_SQL),
    (strict.top_directors_merge_job, strict_sql.TOP_DIRECTORS_STRICT_MERGE_SQL),
    (strict.rating_ranking_job, strict_sql.TOP_BY_GENRE_RATING_SQL),
    (strict.rating_ranking_preview_job, strict_sql.TOP_BY_GENRE_PREVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_strict_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), sql, root)
