"""Strict bronze refresh and daily run; the lenient pipeline on small landed files."""

import datetime as dt
import gzip
import os
import tempfile

import pytest

from reelhouse.plans import pipelines, pipelines_sql, strict, strict_sql
from reelhouse.sources.raw import MissingTableError
from reelhouse.sources.warehouse import Run, Warehouse
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (pipelines.bronze_refresh_load_job, pipelines_sql.BRONZE_REFRESH_LOAD_SQL),
    (pipelines.strict_daily_run_job, pipelines_sql.STRICT_DAILY_RUN_SQL),
    (strict.merge_rerun_job, strict_sql.STRICT_MERGE_RERUN_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_strict_pipeline_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), sql, root)


def test_merge_rerun_changes_only_update_stamps(spark):
    root = data_dir("odd")
    once = {r.movie_id: r for r in strict.popularity_merge_job(spark, root).collect()}
    twice = {r.movie_id: r for r in strict.merge_rerun_job(spark, root).collect()}
    assert set(once) == set(twice)
    t1, t2 = dt.datetime(2027, 1, 10), dt.datetime(2027, 1, 11)
    for k, a in once.items():
        b = twice[k]
        assert (a.title, a.average_rating, a.num_votes, a.popularity_score, a.DW_CreateDate) == \
               (b.title, b.average_rating, b.num_votes, b.popularity_score, b.DW_CreateDate)
        assert b.DW_UpdateDate == (t2 if a.DW_UpdateDate == t1 or (a.DW_CreateDate == t1) else a.DW_UpdateDate)


def test_failed_daily_run_is_logged_and_keeps_versions(spark, tmp_path):
    root = data_dir("sf0.001")
    house = Warehouse(spark, str(tmp_path / "wh"))
    pipelines.run_strict_daily(spark, root, house.root)
    before = house.record()["tables"]
    with pytest.raises(MissingTableError):
        pipelines.run_strict_daily(spark, str(tmp_path / "no-such-folder"), house.root, dt.datetime(2027, 1, 11))
    after = house.record()["tables"]
    assert {t for t in after if after[t] != before[t]} == {"silver/error_log"}
    failures = house.read("silver/error_log").where("error_row IS NULL AND error_desc LIKE 'run failed%'").collect()
    assert len(failures) == 1 and failures[0].timestamp == dt.datetime(2027, 1, 11)


def test_daily_run_shows_all_tables_or_none(spark, tmp_path, monkeypatch):
    root, house = data_dir("odd"), Warehouse(spark, str(tmp_path / "wh"))
    tables = [f"{r.layer}/{r.table_name}" for r in pipelines.run_strict_daily(spark, root, house.root).collect()
              if r.table_name != "error_log"]
    folders = lambda: {t: {p["folder"] for p in house.record()["tables"][t]["parts"].values()} for t in tables}
    rejects = lambda: house.read("silver/error_log").where("error_row IS NOT NULL").count()
    first, logged, write, publish = folders(), rejects(), Run._write, Warehouse.add_record
    assert len(tables) == 10 and all(first.values()) and logged
    for failing in ("bronze/title_ratings", "silver/cast_crew", "gold/director_analytics_table", "silver/error_log", "_commits"):
        def fail_once(original, wanted):
            def call(self, *args):
                if wanted(*args):
                    monkeypatch.setattr(Run, "_write", write)
                    monkeypatch.setattr(Warehouse, "add_record", publish)
                    raise OSError("disk full")
                return original(self, *args)
            return call

        monkeypatch.setattr(Run, "_write", fail_once(write, lambda df, folder, by=None: folder.startswith(failing)))
        monkeypatch.setattr(Warehouse, "add_record", fail_once(publish, lambda record: failing == "_commits"))
        with pytest.raises(OSError, match="disk full"):
            pipelines.run_strict_daily(spark, root, house.root)
        assert folders() == first and rejects() == logged
        kept = {f for parts in folders().values() for f in parts}
        stored = {os.path.relpath(str(p), house.root) for t in tables for p in (tmp_path / "wh" / t).iterdir()}
        # Nothing is left of the failed run, unless its commit failed.
        assert failing == "_commits" or all(any(f.startswith(s) for f in kept) for s in stored)
    pipelines.run_strict_daily(spark, root, house.root)
    assert all(not folders()[t] & first[t] for t in tables) and rejects() == 2 * logged
    assert house.read("gold/movie_popularity", 1).count() == house.read("gold/movie_popularity").count()


def _write_tsv_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def tiny_dumps(tmp_path):
    """Made-up dump files: a stray quote, 'None' as a title, an empty cell, a short
    row, non-ASCII text and a padded marker."""
    d = tmp_path / "dumps"
    files = {
        "title_basics": [
            "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
            'tt1\tmovie\t"Alpha\tAlpha\t0\t2001\t\\N\t100\tDrama,Comedy',
            "tt2\tmovie\tNone\tNone\t0\t2010\t\\N\t \\N \tDrama",
            "tt3\tmovie\tÉté\tÉté\t0\t2015\t\\N\t\tDrama",
            "tt4\tmovie\tShort",
        ],
        "title_ratings": ["tconst\taverageRating\tnumVotes", "tt1\t8.0\t10000", "tt2\t7.0\t100", "tt3\t6.0\t5000"],
        "title_principals": ["tconst\tordering\tnconst\tcategory\tjob\tcharacters",
                             "tt1\t1\tnm1\tdirector\t\\N\t\\N", "tt2\t1\tnm1\tdirector\t\\N\t\\N",
                             "tt3\t1\tnm1\tdirector\t\\N\t\\N"],
        "name_basics": ["nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles",
                        "nm1\tAda\t\\N\t\\N\tdirector\ttt1"],
    }
    paths = {}
    for table, lines in files.items():
        paths[table] = str(d / f"{table}.tsv.gz")
        _write_tsv_gz(paths[table], lines)
    return paths


def test_lenient_run_on_landed_files(spark, tiny_dumps, tmp_path):
    wh = str(tmp_path / "wh")
    day1, day2 = dt.date(2027, 1, 8), dt.date(2027, 1, 9)
    first = {(r.layer, r.table_name): r.rows_written for r in pipelines.run_lenient(spark, wh, day1, "all",
                                                                                     tiny_dumps).collect()}
    assert first[("bronze", "title_basics")] == 4
    assert first[("silver", "movies")] == 3
    assert first[("gold", "top_directors")] == 1
    pipelines.run_lenient(spark, wh, day2, "all", tiny_dumps)
    pipelines.run_lenient(spark, wh, day2, "all", tiny_dumps)
    counts = {(r.layer, r.table_name, r.ingestion_date): r.row_count
              for r in pipelines.lenient_table_counts(spark, wh).collect()}
    for (layer, name), n in first.items():
        assert counts[(layer, name, day1)] == n == counts[(layer, name, day2)]
    titles = {r.tconst: r for r in spark.read.parquet(f"{wh}/bronze/title_basics").where(
        "ingestion_date = '2027-01-09'").collect()}
    assert titles["tt1"].primaryTitle == '"Alpha' and titles["tt2"].primaryTitle == "None"
    assert titles["tt2"].runtimeMinutes == " \\N " and titles["tt3"].primaryTitle == "Été"
    assert titles["tt3"].runtimeMinutes is None and titles["tt4"].startYear is None
    csv = spark.read.option("header", True).csv(f"{wh}/gold/popularity.csv")
    assert csv.count() == 3 and len(os.listdir(f"{wh}/gold/popularity.csv")) >= 1


def test_strict_run_from_dump_files(spark, tiny_dumps, tmp_path):
    warehouse = str(tmp_path / "wh")
    counts = {(r.layer, r.table_name): r.row_count for r in pipelines.run_strict_daily(
        spark, data_dir("odd"), warehouse, dt.datetime(2027, 1, 10), dump_files=tiny_dumps).collect()}
    assert counts[("bronze", "title_basics")] == 4 and counts[("silver", "ratings")] == 3
    movies = Warehouse(spark, warehouse).read("silver/movies").collect()
    assert [(r.movie_id, r.title, r.runtime_minutes) for r in movies] == [("tt1", '"Alpha', 100)]
    scored = Warehouse(spark, warehouse).read("gold/movie_popularity").where("movie_id = 'tt1'").collect()
    assert [(r.title, r.average_rating, r.num_votes) for r in scored] == [('"Alpha', 8.0, 10000)]


def test_lenient_layer_needs_its_inputs(spark, tmp_path):
    with pytest.raises(MissingTableError, match="title_basics"):
        pipelines.run_lenient(spark, str(tmp_path / "empty"), dt.date(2027, 1, 9), "silver")


def test_strict_merge_sql_constant_is_a_select():
    assert strict_sql.POPULARITY_STRICT_MERGE_SQL.lstrip().startswith("WITH")


def test_lenient_all_dates_and_append_mode(spark, tiny_dumps, tmp_path):
    wh = str(tmp_path / "wh")
    day1, day2 = dt.date(2027, 1, 8), dt.date(2027, 1, 9)
    pipelines.run_lenient(spark, wh, day1, "bronze", tiny_dumps)
    pipelines.run_lenient(spark, wh, day2, "bronze", tiny_dumps)
    out = {(r.layer, r.table_name): r.rows_written
           for r in pipelines.run_lenient(spark, wh, day2, "silver", date_filter=False).collect()}
    assert out[("silver", "movies")] == 6  # both dates reprocessed, never mixed
    counts = {(r.table_name, r.ingestion_date): r.row_count for r in pipelines.lenient_table_counts(spark, wh).collect()
              if r.layer == "silver"}
    assert counts[("movies", day1)] == counts[("movies", day2)] == 3
    wh2 = str(tmp_path / "wh2")
    for _ in range(2):
        pipelines.run_lenient(spark, wh2, day1, "bronze", tiny_dumps, write_mode="append")
    assert spark.read.parquet(f"{wh2}/bronze/title_basics").count() == 8


def test_verbatim_read_fills_markers(spark, tiny_dumps):
    from reelhouse.sources.raw import read_tsv_verbatim
    rows = {r.tconst: r for r in read_tsv_verbatim(spark, tiny_dumps["title_basics"], "title_basics").collect()}
    assert rows["tt3"].runtimeMinutes == "\\N" and rows["tt4"].genres == "\\N"
    assert rows["tt1"].primaryTitle == '"Alpha' and rows["tt2"].primaryTitle == "None"


def test_empty_dump_keeps_stored_dates(spark, tiny_dumps, tmp_path):
    bronze = str(tmp_path / "bronze")
    day1, day2 = dt.date(2027, 1, 8), dt.date(2027, 1, 9)
    pipelines.bronze_snapshot(spark, tiny_dumps, bronze, day1)
    empty = {"title_basics": str(tmp_path / "empty" / "title_basics.tsv.gz")}
    # A header-only dump file, made up for this test.
    _write_tsv_gz(empty["title_basics"], [
        "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres"])
    written = pipelines.bronze_snapshot(spark, empty, bronze, day1)
    assert written == {"title_basics": 0}
    pipelines.bronze_snapshot(spark, tiny_dumps, bronze, day2)
    counts = {(r.table_name, r.ingestion_date): r.row_count
              for r in pipelines.bronze_snapshot_counts(spark, bronze).collect()}
    assert counts[("title_basics", day1)] == counts[("title_basics", day2)] == 4


def test_second_daily_run_upserts_into_the_first(spark, tmp_path):
    root = data_dir("sf0.001")
    warehouse = str(tmp_path / "wh")
    pipelines.run_strict_daily(spark, root, warehouse, dt.datetime(2027, 1, 10))
    second = {(r.layer, r.table_name): r.row_count
              for r in pipelines.run_strict_daily(spark, root, warehouse, dt.datetime(2027, 1, 11)).collect()}
    popularity = Warehouse(spark, warehouse).read("gold/movie_popularity")
    assert_matches_sql(popularity.select(*strict.merge_rerun_job(spark, root).columns),
                       strict_sql.STRICT_MERGE_RERUN_SQL, root)
    log = Warehouse(spark, warehouse).read("silver/error_log")
    assert log.count() == 2 * second[("silver", "error_log")]


def test_many_dump_files_are_loaded_by_several_tasks_for_each_core(spark, tmp_path):
    folder = tmp_path / "title.ratings.tsv.gz"
    folder.mkdir()
    for i in range(16):
        (folder / f"part-{i}.gz").write_bytes(gzip.compress(f"tconst\taverageRating\tnumVotes\ntt{i}\t5\t7\n".encode()))
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    assert pipelines.bronze_snapshot(spark, {"title_ratings": str(folder)}, f"{tmp_path}/bronze") == {"ratings": 16}
    assert len(list((tmp_path / "bronze" / "ratings").glob("*/part-*"))) == 16
    assert spark.conf.get(setting, None) == before
