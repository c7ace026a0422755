"""Catalogue reports against expected-result SQL, plus property checks of the
approximate and sampling reports."""

import math

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import reports, reports_sql
from tests.conftest import assert_matches_sql, data_dir, duck_rows

CASES = [
    (reports.genre_summary_job, reports_sql.GENRE_SUMMARY_SQL),
    (reports.year_genre_popularity_job, reports_sql.YEAR_GENRE_POPULARITY_SQL),
    (reports.genre_pairs_job, reports_sql.GENRE_PAIRS_SQL),
    (reports.director_best_movie_job, reports_sql.DIRECTOR_BEST_MOVIE_SQL),
    (reports.director_genre_affinity_job, reports_sql.DIRECTOR_GENRE_AFFINITY_SQL),
    (reports.person_career_span_job, reports_sql.PERSON_CAREER_SPAN_SQL),
    (reports.person_credit_counts_job, reports_sql.PERSON_CREDIT_COUNTS_SQL),
    (reports.title_credit_summary_job, reports_sql.TITLE_CREDIT_SUMMARY_SQL),
    (reports.actor_director_pairs_job, reports_sql.ACTOR_DIRECTOR_PAIRS_SQL),
    (reports.knownfor_unresolved_job, reports_sql.KNOWNFOR_UNRESOLVED_SQL),
    (reports.profession_counts_job, reports_sql.PROFESSION_COUNTS_SQL),
    (reports.namesake_report_job, reports_sql.NAMESAKE_REPORT_SQL),
    (reports.vote_bucket_counts_job, reports_sql.VOTE_BUCKET_COUNTS_SQL),
    (reports.runtime_by_genre_job, reports_sql.RUNTIME_BY_GENRE_SQL),
    (reports.null_marker_audit_job, reports_sql.NULL_MARKER_AUDIT_SQL),
    (reports.title_type_decade_counts_job, reports_sql.TITLE_TYPE_DECADE_COUNTS_SQL),
    (reports.multi_role_credits_job, reports_sql.MULTI_ROLE_CREDITS_SQL),
    (reports.orphan_credit_report_job, reports_sql.ORPHAN_CREDIT_REPORT_SQL),
    (reports.orphan_rating_report_job, reports_sql.ORPHAN_RATING_REPORT_SQL),
    (reports.approx_top_credited_people_job, reports_sql.APPROX_TOP_CREDITED_PEOPLE_SQL),
    (reports.raw_key_check_job, reports_sql.RAW_KEY_CHECK_SQL),
    (reports.duplicate_key_report_job, reports_sql.DUPLICATE_KEY_REPORT_SQL),
    (reports.raw_column_profile_job, reports_sql.RAW_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), sql, root)


EXACT_PEOPLE_PER_GENRE_SQL = "WITH " + reports_sql.LENIENT_SILVER_CTES + """
SELECT t.genre, count(DISTINCT c.person_id) AS people
FROM silver_cast_crew c JOIN silver_movies m ON c.movie_id = m.tconst, unnest(m.genres) AS t(genre)
GROUP BY t.genre
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_people_per_genre_within_tolerance(spark, folder):
    root = data_dir(folder)
    got = {r.genre: r.approx_people for r in reports.approx_distinct_people_per_genre_job(spark, root).collect()}
    _, exact = duck_rows(EXACT_PEOPLE_PER_GENRE_SQL, root)
    assert set(got) == {g for g, _ in exact}
    for genre, n in exact:
        assert abs(got[genre] - n) <= (2 if n < 40 else 0.05 * n), (genre, got[genre], n)


RUNTIMES_SQL = "WITH " + reports_sql.STRICT_SILVER_CTES + """
SELECT DISTINCT m.movie_id, m.runtime_minutes, trim(t.tok, ' ') AS genre
FROM silver_movies m, unnest(string_split(m.genres, ',')) AS t(tok) WHERE trim(t.tok, ' ') <> ''
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_runtime_quantiles_rank_tolerance(spark, folder):
    root = data_dir(folder)
    _, rows = duck_rows(RUNTIMES_SQL, root)
    by_genre = {}
    for _, rt, g in rows:
        by_genre.setdefault(g, []).append(rt)
    got = reports.approx_runtime_quantiles_job(spark, root).collect()
    assert {r.genre for r in got} == set(by_genre)
    for r in got:
        values = sorted(by_genre[r.genre])
        n = len(values)
        assert r.movies == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (r.genre, q, v)


def test_sample_titles_size_and_rerun(spark):
    root = data_dir("sf0.01")
    titles = spark.read.parquet(f"{root}/title_basics.parquet")
    n_in = titles.count()
    movie_share = titles.where(F.col("titleType") == "movie").count() / n_in
    sample = reports.sample_titles_job(spark, root)
    rows = sample.collect()
    n = len(rows)
    assert abs(n - 0.05 * n_in) <= 4 * math.sqrt(0.0475 * n_in) + 2
    share = sum(1 for r in rows if r.titleType == "movie") / n
    assert abs(share - movie_share) <= 4 * math.sqrt(movie_share * (1 - movie_share) / n)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, reports.sample_titles_job(spark, root).collect()),
                                                       key=str)
    assert sample.columns == titles.columns
