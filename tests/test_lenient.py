"""Lenient silver and gold datasets against their expected-result SQL."""

import pytest

from reelhouse.plans import lenient, lenient_sql
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (lenient.silver_movies_job, lenient_sql.SILVER_MOVIES_LENIENT_SQL),
    (lenient.silver_ratings_job, lenient_sql.SILVER_RATINGS_LENIENT_SQL),
    (lenient.silver_principals_job, lenient_sql.SILVER_PRINCIPALS_LENIENT_SQL),
    (lenient.silver_names_job, lenient_sql.SILVER_NAMES_LENIENT_SQL),
    (lenient.silver_cast_crew_job, lenient_sql.SILVER_CAST_CREW_LENIENT_SQL),
    (lenient.popularity_job, lenient_sql.POPULARITY_LENIENT_SQL),
    (lenient.popularity_min_votes_job, lenient_sql.POPULARITY_MIN_VOTES_SQL),
    (lenient.top_by_genre_job, lenient_sql.TOP_BY_GENRE_LENIENT_SQL),
    (lenient.director_stats_job, lenient_sql.DIRECTOR_STATS_SQL),
    (lenient.top_directors_job, lenient_sql.TOP_DIRECTORS_LENIENT_SQL),
    (lenient.top_directors_min_votes_job, lenient_sql.TOP_DIRECTORS_MIN_VOTES_SQL),
    (lenient.top_actors_job, lenient_sql.TOP_ACTORS_BY_POPULARITY_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lenient_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), sql, root)
