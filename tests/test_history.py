"""Title history and genre charts against SQL, and on deliveries made up for these tests."""

import datetime as dt
import random

import pytest

from reelhouse.plans import history, history_sql
from reelhouse.streaming.dump_stream import DUMP_LINES_SCHEMA
from tests.conftest import assert_matches_sql, data_dir

CASES = [(history.title_history_job, history_sql.TITLE_HISTORY_SQL), (history.genre_chart_moves_job, history_sql.GENRE_CHART_MOVES_SQL)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), sql, root)


def deliveries(late):
    """Ratings and titles of ten days; with ``late`` every line lands days later, in any order, and twice."""
    r = random.Random(3)
    rows = []
    for day in range(1, 11):
        date = dt.date(2027, 1, day)
        for title in range(6):
            if r.random() < 0.7:
                rows.append(("title.ratings", "r", date, title, f"tt{title}\t{r.choice(['7.0', '8.0'])}\t{r.choice([5000, 6000])}"))
            if r.random() < 0.3:
                rows.append(("title.basics", "b", date, title, f"tt{title}\tmovie\tT\tT\t0\t2001\t\\N\t90\t{r.choice(['Drama', 'Drama, War'])}"))
    if late:
        rows = rows * 2
        r.shuffle(rows)
    landed = lambda i, date: dt.datetime(2027, 2, 1) + dt.timedelta(seconds=i) if late else dt.datetime(2027, 1, date.day, 12)
    return [(i, dataset, file, date, landed(i, date), line_no, line) for i, (dataset, file, date, line_no, line) in enumerate(rows)]


def test_late_and_repeated_lines_change_nothing(spark):
    days = [dt.date(2027, 1, d) for d in range(1, 11)]
    punctual, late = (spark.createDataFrame(deliveries(x), DUMP_LINES_SCHEMA) for x in (False, True))
    versions = sorted(history.title_history(punctual).collect(), key=lambda v: (v.tconst, v.valid_from))
    assert versions == sorted(history.title_history(late).collect(), key=lambda v: (v.tconst, v.valid_from))
    for a, b in zip(versions, versions[1:]):
        assert a.valid_to == (b.valid_from - dt.timedelta(days=1) if a.tconst == b.tconst else None)
        assert a.tconst != b.tconst or a[3:] != b[3:]
    charts = history.genre_charts(late, days, n=3)
    assert set(charts.collect()) == set(history.genre_charts(punctual, days, n=3).collect())
    # Each day's chart is that of a catalogue which ends on this day.
    for i in (2, 6):
        until = history.genre_charts(late.where(late.dump_date <= days[i]), days[:i + 1], n=3)
        assert set(charts.where(f"day = {i}").collect()) == set(until.where(f"day = {i}").collect()) != set()
