"""Daily load errors against SQL, and on a few rejects made up for this test."""

import datetime as dt

import pytest

from reelhouse.plans import dumps_sql, monitor
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_monitor_matches_sql(spark, folder):
    root = data_dir(folder)
    assert_matches_sql(monitor.daily_reject_monitor_job(spark, root), dumps_sql.DAILY_REJECT_MONITOR_SQL, root)


def test_a_key_alerts_once_and_again_after_a_clean_day(spark):
    days = [dt.date(2027, 1, d) for d in (3, 4, 6, 7)]  # no delivery on the 5th
    message = monitor.MESSAGES[0]
    rejects = spark.createDataFrame([(days[i], message, k) for i, k in ((0, "a"), (1, "a"), (1, "a"), (2, "b"), (3, "a"), (3, "b"))],
                                    "dump_date date, error_desc string, key string")
    rows = monitor.reject_changes(rejects, spark.createDataFrame([(d,) for d in days * 2], "dump_date date")).collect()
    assert len(rows) == 16
    found = {r.dump_date: tuple(r)[2:] for r in rows if r.error_desc == message}
    assert [found[d] for d in days] == [(1, 1, 0, True), (2, 0, 0, False), (1, 1, 1, True), (2, 1, 0, True)]
