"""Streaming jobs on small made-up deliveries: replayed batches, restarts,
re-deliveries and late lines."""

import datetime as dt
import os
import tempfile

from reelhouse.streaming import dump_stream

D3, D4 = dt.date(2027, 1, 3), dt.date(2027, 1, 4)


def _lines(spark, rows):
    return spark.createDataFrame(rows, dump_stream.DUMP_LINES_SCHEMA)


def _t(day, hour):
    return dt.datetime(2027, 1, day, hour)


def test_replayed_batch_writes_once(spark):
    bronze = os.path.join(tempfile.mkdtemp(), "bronze")
    # Made-up rating lines: one re-delivered within the batch, one later.
    first = _lines(spark, [
        (1, "title.ratings", "r0", D3, _t(3, 1), 2, "tt1\t7.0\t10"),
        (2, "title.ratings", "r0", D3, _t(3, 2), 2, "tt1\t7.0\t10"),
        (3, "title.ratings", "r0", D3, _t(3, 3), 3, "tt2\t5.0"),
    ])
    dump_stream.ratings_bronze_batch(first, 0, bronze)
    dump_stream.ratings_bronze_batch(first, 0, bronze)  # replay after a failure
    later = _lines(spark, [(4, "title.ratings", "r0", D3, _t(4, 1), 2, "tt1\t7.0\t10"),
                           (5, "title.ratings", "r0", D3, _t(4, 2), 4, "tt3\t6.0\t")])
    dump_stream.ratings_bronze_batch(later, 1, bronze)
    rows = sorted(tuple(r) for r in dump_stream.ratings_bronze_table(spark, bronze)
                  .select("line_no", "tconst", "numVotes", "landed_at").collect())
    assert rows == [(2, "tt1", "10", _t(3, 1)), (4, "tt3", "\\N", _t(4, 2))]


def test_stream_restart_and_late_lines(spark):
    base = tempfile.mkdtemp()
    landing, changes, ck = (os.path.join(base, p) for p in ("landing", "changes", "ck"))
    counts, seen, ck2 = (os.path.join(base, p) for p in ("counts", "seen", "ck2"))
    # Made-up deliveries: day-4 lines land first, a late day-3 line lands after them.
    _lines(spark, [
        (1, "title.ratings", "r0", D4, _t(4, 1), 2, "tt1\t8.0\t100"),
        (2, "title.ratings", "r0", D4, _t(4, 2), 3, "tt2\t11.0\t5"),
    ]).coalesce(1).write.parquet(landing, mode="append")
    for _ in range(2):  # the second start finds nothing new
        dump_stream.start_latest_rating(dump_stream.read_line_stream(spark, landing, 1), changes, ck).awaitTermination()
        dump_stream.start_daily_line_counts(dump_stream.read_line_stream(spark, landing, 1), seen, counts,
                                            ck2).awaitTermination()
    _lines(spark, [
        (3, "title.ratings", "r0", D3, _t(6, 1), 2, "tt1\t3.0\t100"),
        (4, "title.ratings", "r0", D4, _t(6, 2), 2, "tt1\t8.0\t100"),
        (5, "title.ratings", "r0", D3, _t(6, 3), 4, " tt2\t6.5\t 7 "),
    ]).coalesce(1).write.parquet(landing, mode="append")
    dump_stream.start_latest_rating(dump_stream.read_line_stream(spark, landing, 1), changes, ck).awaitTermination()
    dump_stream.start_daily_line_counts(dump_stream.read_line_stream(spark, landing, 1), seen, counts,
                                        ck2).awaitTermination()
    latest = {r.tconst: (r.average_rating, r.num_votes, r.dump_date)
              for r in dump_stream.latest_rating_table(spark, changes).collect()}
    assert latest == {"tt1": (8.0, 100, D4), " tt2": (6.5, 7, D3)}
    c = {(r.dump_date, r.data_lines, r.on_time, r.late) for r in dump_stream.daily_line_counts_table(spark, counts)
         .collect()}
    assert c == {(D4, 2, 2, 0), (D3, 2, 0, 2)}


def test_a_title_and_its_rating_meet_over_batches_without_a_state_store(spark, tmp_path):
    landing, table, ck = (f"{tmp_path}/{p}" for p in ("landing", "scores", "ck"))
    # Made-up lines: the rating of tt1 lands before its title, which then changes; tt2 stops being a movie.
    title = "{}\t{}\t{}\tx\t0\t2020\t\\N\t90\tDrama".format
    for day, rows in ((3, [("title.ratings", "tt1\t8.0\t100"), ("title.basics", title("tt2", "movie", "Two"))]),
                      (4, [("title.basics", title("tt1", "movie", "One")), ("title.ratings", "tt2\t7.0\t10")]),
                      (5, [("title.basics", title("tt1", "movie", "Uno")), ("title.basics", title("tt2", "short", "Two"))])):
        _lines(spark, [(day * 10 + i, ds, ds, dt.date(2027, 1, day), _t(day, 1), i + 2, line) for i, (ds, line) in enumerate(rows)]
               ).coalesce(1).write.parquet(landing, mode="append")
        dump_stream.start_movie_popularity(dump_stream.read_line_stream(spark, landing, 1), table, ck).awaitTermination()
    scores = dump_stream.movie_popularity_table(spark, table)
    assert [tuple(r) for r in scores.collect()] == [("tt1", "Uno", 2020, 8.0, 100, 16.0)]
    assert scores.schema.names == spark.createDataFrame([], dump_stream.POPULARITY_SCHEMA).schema.names
    assert not os.path.exists(f"{ck}/state")


def test_the_line_count_monitor_keeps_no_text(spark, tmp_path):
    # A made-up rating line.
    lines = _lines(spark, [(1, "title.ratings", "r0", D3, _t(3, 1), 2, "tt1\t7.0\t10")])
    dump_stream.daily_line_counts_batch(lines, 0, f"{tmp_path}/seen", f"{tmp_path}/counts")
    assert set(spark.read.parquet(f"{tmp_path}/seen").columns) == {*dump_stream.LINE_KEY, "landed_at", "kind", "batch_id"}


def test_a_merge_writes_one_file_for_a_small_bucket(spark, tmp_path):
    # Made-up ratings of many titles, more than one for each task and bucket.
    spark.range(2000).selectExpr(
        "id AS line_id", "'title.ratings' AS dataset", "'r0' AS file_name", "DATE'2027-01-03' AS dump_date",
        "TIMESTAMP_NTZ'2027-01-03 01:00:00' AS landed_at", "id AS line_no",
        "concat_ws('\t', concat('tt', id), '7.0', '10') AS line").write.parquet(f"{tmp_path}/landing")
    dump_stream.start_latest_rating(dump_stream.read_line_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/latest", f"{tmp_path}/ck").awaitTermination()
    latest = dump_stream.latest_rating_table(spark, f"{tmp_path}/latest")
    assert latest.count() == 2000
    assert len(latest.inputFiles()) == 16
