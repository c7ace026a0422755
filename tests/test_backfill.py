"""Loading dump days in any order, with stops, and undoing one, on small dump files made up for this test."""

import datetime as dt
import gzip

from reelhouse.plans import backfill
from tests.conftest import data_dir

DAYS = [dt.date(2027, 1, d) for d in (3, 4, 5)]


def write_day(folder, day, titles, votes):
    """Title and rating files of one day: ``titles`` in both, with a short line and a repeated header between them."""
    basics = ["tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres", "short\tline"]
    basics += [f'{t}\tmovie\t"{t} of {day.day}\t\t0\t2001\t\\N\t90\tDrama' for t in titles]
    ratings = ["tconst\taverageRating\tnumVotes", *(f"{t}\t7.5\t{votes}" for t in titles), "tconst\taverageRating\tnumVotes", ""]
    paths = {}
    for dataset, lines in (("title.basics", basics), ("title.ratings", ratings)):
        paths[dataset] = f"{folder}/{day}-{dataset}.txt.gz"
        with gzip.open(paths[dataset], "wt", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    return paths


def test_days_can_stop_come_late_and_go(spark, tmp_path):
    root = data_dir("odd")
    files = {day: write_day(tmp_path, day, titles, votes) for day, titles, votes in zip(
        DAYS, (["new1", "new2"], ["new2", "new3"], ["new1", "new3"]), (6000, 7000, 8000))}
    gold = lambda house: [sorted((tuple(r) for r in house.read(f"gold/{t}").collect()), key=str)
                          for t in ("movie_popularity", "top_movies_by_genre_table", "director_analytics_table")]
    rejects = lambda house: house.read("silver/error_log").count()
    whole = backfill.load_days(spark, files, str(tmp_path / "whole"), root)
    new = {r.movie_id: r for r in whole.read("gold/movie_popularity").where("movie_id like 'new%'").collect()}
    assert [(new[t].num_votes, new[t].title, new[t].DW_CreateDate.day, new[t].DW_UpdateDate.day) for t in ("new1", "new2", "new3")] == [
        (8000, '"new1 of 5', 4, 6), (7000, '"new2 of 4', 4, 5), (8000, '"new3 of 5', 5, 6)]

    # The middle day comes last, and each call is a process of its own that finds the earlier ones done.
    parts = str(tmp_path / "parts")
    backfill.load_days(spark, {DAYS[0]: files[DAYS[0]]}, parts, root)
    house = backfill.load_days(spark, {d: files[d] for d in (DAYS[0], DAYS[2])}, parts, root)
    without, number = gold(house), house.record()["number"]
    assert number == 2
    house = backfill.load_days(spark, files, parts, root)
    assert gold(house) == gold(whole) and rejects(house) == rejects(whole)

    for _ in range(2):
        backfill.undo_day(house, DAYS[1], root)
        assert gold(house) == without and "new2 of 4" not in str(gold(house))
    last = house.record()["number"]
    backfill.undo_day(house, dt.date(2027, 1, 9), root)
    backfill.load_days(spark, files, parts, root)  # an undone day stays out
    assert house.record()["number"] == last
