"""Dump-line parsing, quarantine, reconciliation and day-over-day changes."""

import pytest

from reelhouse.plans import dumps, dumps_sql
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (dumps.parse_lines_job, dumps_sql.DUMP_LINES_PARSE_SQL),
    (dumps.quarantine_job, dumps_sql.DUMP_LINES_QUARANTINE_SQL),
    (dumps.reconcile_job, dumps_sql.DUMP_FILE_RECONCILE_SQL),
    (dumps.rating_day_over_day_job, dumps_sql.RATING_DAY_OVER_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dump_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), sql, root)


def test_classify_odd_lines(spark):
    # Made-up delivered lines covering each kind of line.
    import datetime as dt
    rows = [
        (1, "title.ratings", "f", dt.date(2027, 1, 3), dt.datetime(2027, 1, 3, 1), 1, "tconst\taverageRating\tnumVotes\r"),
        (2, "title.ratings", "f", dt.date(2027, 1, 3), dt.datetime(2027, 1, 3, 2), 2, "tt1\t7.0\t"),
        (3, "title.ratings", "f", dt.date(2027, 1, 3), dt.datetime(2027, 1, 3, 3), 3, ""),
        (4, "title.ratings", "f", dt.date(2027, 1, 3), dt.datetime(2027, 1, 3, 4), 4, "tt2\t\"5.0"),
        (5, "title.ratings", "f", dt.date(2027, 1, 3), dt.datetime(2027, 1, 3, 5), 5, "tt3\t1\t2\t3"),
        (6, "title.ratings", "f", dt.date(2027, 1, 3), dt.datetime(2027, 1, 3, 6), 2, "tt1\t7.0\t"),
        (7, "title.ratings", "f", dt.date(2027, 1, 3), dt.datetime(2027, 1, 3, 7), 6, "tconst\taverageRating\tnumVotes"),
    ]
    df = spark.createDataFrame(rows, "line_id long, dataset string, file_name string, dump_date date, "
                                     "landed_at timestamp_ntz, line_no long, line string")
    got = {r.line_id: r for r in dumps.parse_lines(df).collect()}
    assert got[1].kind == "header" and got[1].fields is None and got[1].field_count == 3
    assert got[2].kind == "ok" and got[2].fields == ["tt1", "7.0", "\\N"]
    assert got[3].kind == "empty" and got[3].field_count == 0
    assert got[4].kind == "short" and got[4].fields == ["tt2", '"5.0']
    assert got[5].kind == "long" and got[5].field_count == 4
    assert got[6].repeat and not got[2].repeat
    q = {r.line_id: r.reason for r in dumps.quarantine(df).collect()}
    assert q == {3: "empty", 4: "short", 5: "long", 7: "header_repeat"}
