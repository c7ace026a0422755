"""Cleaning the stored gold tables against SQL, twice in a row, and with an empty delivery."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import cleanup, cleanup_sql
from reelhouse.sources.warehouse import Warehouse
from tests.conftest import assert_matches_sql, data_dir

LATER = dt.datetime(2027, 1, 11)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_removed_rows_match_sql_and_a_second_cleanup_removes_nothing(spark, folder, tmp_path):
    root = data_dir(folder)
    house = Warehouse(spark, str(tmp_path))
    removed = cleanup.clean_warehouse(house, root)
    assert_matches_sql(removed, cleanup_sql.GOLD_STALE_CLEANUP_SQL, root)
    assert cleanup.clean_warehouse(house, root, LATER).count() == 0
    assert house.read(cleanup.ARCHIVE).count() == removed.count()
    report = house.read(cleanup.REPORT).where("NOT source_empty")
    charts = house.read("gold/top_movies_by_genre_table").groupBy("genre").count()
    if report.where("table_name = 'top_by_genre'").count():
        assert charts.where(F.col("count") > 10).count() == 0
