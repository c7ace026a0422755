"""The warehouse's commit records and bucketed tables, on rows made up for these tests."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError

from reelhouse.operators.merge import KeyCheckError, merge_upsert
from reelhouse.sources.tables import write_snapshot
from reelhouse.sources.warehouse import Warehouse

SCHEMA = "id string, value int, DW_CreateDate timestamp_ntz, DW_UpdateDate timestamp_ntz"
DAYS = [dt.datetime(2027, 1, d) for d in range(1, 5)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def house(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def merge(house, source, day, **options):
    frame = house.spark.createDataFrame(source, "id string, value int")
    start = house.spark.createDataFrame([("old", 0, DAYS[0], None), (None, 9, DAYS[0], None)], SCHEMA)
    with house.begin(str(day)) as run:
        run.merge("gold/t", frame, ["id"], lambda stored, new: merge_upsert(stored, new, ["id"], day), start, null_keys=True, **options)
    return start, frame


def folders(house):
    return {key: part["folder"] for key, part in house.record()["tables"]["gold/t"]["parts"].items()}


def test_merging_buckets_gives_the_rows_of_merging_the_whole_table(house):
    start, many = merge(house, [(f"k{i}", i) for i in range(500)], DAYS[1], buckets=16)
    whole = merge_upsert(start, many, ["id"], DAYS[1])
    assert rows(house.read("gold/t")) == rows(whole) and len(folders(house)) == 16
    before = folders(house)
    _, few = merge(house, [("k7", -7), ("new", 1), (None, 2)], DAYS[2])
    assert rows(house.read("gold/t")) == rows(merge_upsert(whole, few, ["id"], DAYS[2]))
    assert 1 <= sum(folders(house)[k] != before[k] for k in before) <= 3
    before = folders(house)
    merge(house, [], DAYS[3])
    assert folders(house) == before and house.record()["number"] == 3


def test_each_run_stays_readable(house):
    for day in DAYS[1:]:
        merge(house, [("k", day.day)], day)
    assert [[r.value for r in house.read("gold/t", n).where("id = 'k'").collect()] for n in (1, 2, 3)] == [[2], [3], [4]]
    with pytest.raises(FileNotFoundError):
        house.read("gold/t", 0)


def test_repeated_keys_are_refused_and_leave_no_files(house, tmp_path):
    merge(house, [("k", 1)], DAYS[1])
    before = house.record()
    with pytest.raises(KeyCheckError):
        merge(house, [("k", 1), ("k", 2)], DAYS[2])
    assert house.record() == before and len(list((tmp_path / "wh" / "gold" / "t").iterdir())) == 1


def test_of_two_runs_at_once_the_second_is_refused(house):
    merge(house, [("k", 1)], DAYS[1])
    first, second = house.begin("first"), house.begin("second")
    first.commit()
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"):
        second.commit()
    assert house.record()["run"] == "first"


def test_numbers_of_more_digits_come_later(spark, house):
    merge(house, [("k", 1)], DAYS[1])
    record = house.record()
    for number in (999_999_999_998, 999_999_999_999):
        record = house.add_record({**record, "number": number, "run": str(number)})
    assert house.record()["number"] == 10**12 and rows(house.read("gold/t")) == rows(house.read("gold/t", 1))


def test_a_snapshot_write_leaves_the_session_as_it_was(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    rows = spark.range(6).selectExpr("id", "date_add(DATE'2027-01-01', CAST(id % 3 AS int)) AS ingestion_date")
    assert write_snapshot(rows, f"{tmp_path}/t") == 6
    assert len(spark.read.parquet(f"{tmp_path}/t").select("ingestion_date").distinct().collect()) == 3
    assert spark.conf.get(setting, None) == before
