"""The comparison of both rule sets and the movie documents, against SQL."""

import pytest

from reelhouse.operators.quality import duplicate_keys
from reelhouse.plans import profiles, profiles_sql
from tests.conftest import assert_matches_sql, data_dir

FOLDERS = pytest.mark.parametrize("folder", ["odd", "sf0.01"])


@FOLDERS
def test_reconciliation_matches_sql(spark, folder):
    root = data_dir(folder)
    found = profiles.profile_reconciliation_job(spark, root)
    assert_matches_sql(found, profiles_sql.PROFILE_RECONCILIATION_SQL, root)
    assert found.where("outcome = 'lenient_only' and size(strict_failures) = 0").count() == 0


@FOLDERS
def test_documents_hold_every_credit_once(spark, folder):
    root = data_dir(folder)
    documents = profiles.movie_documents_job(spark, root)
    assert documents.where("credits is null").count() == 0
    credits = documents.selectExpr("* except (credits)", "posexplode_outer(credits) as (place, credit)").selectExpr("* except (credit)", "credit.*")
    assert_matches_sql(credits, profiles_sql.MOVIE_DOCUMENT_CREDITS_SQL, root)


def test_rows_that_differ_only_in_the_place_of_a_null_are_two_versions(spark):
    df = spark.createDataFrame([("k", "a", None), ("k", None, "a"), ("k", None, "a"), ("x", "a", None)], "id string, b string, c string")
    assert [tuple(r) for r in duplicate_keys(df, ["id"], "t").collect()] == [("t", "k", None, 3, 2)]
