"""CSV exports: one file with a header, exact round trip of awkward values."""

import glob
import os

import pytest
from pyspark.sql import types as T

from reelhouse.plans import lenient, lenient_sql
from reelhouse.sources.tables import export_csv, read_csv_export
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (lenient.popularity_csv_job, lenient_sql.POPULARITY_CSV_EXPORT_SQL),
    (lenient.top_by_genre_csv_job, lenient_sql.TOP_BY_GENRE_CSV_EXPORT_SQL),
    (lenient.top_directors_csv_job, lenient_sql.TOP_DIRECTORS_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_export_round_trip_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), sql, root)


def test_awkward_values_round_trip(spark, tmp_path):
    schema = T.StructType([T.StructField("title", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("genres", T.ArrayType(T.StringType()))])
    # Made-up rows: a comma, quotes, a line break, a NULL score and an empty title.
    rows = [('Hello, "World"', 1.5, ["Drama", "Comedy"]), ("two\nlines", None, None), ("", 0.1, [])]
    path = str(tmp_path / "out.csv")
    export_csv(spark.createDataFrame(rows, schema), path)
    assert len(glob.glob(os.path.join(path, "part-*.csv"))) == 1
    back = read_csv_export(spark, path, T.StructType([T.StructField("title", T.StringType()),
                                                      T.StructField("score", T.DoubleType()),
                                                      T.StructField("genres", T.StringType())]))
    got = sorted(back.collect(), key=lambda r: str(r.title))
    assert [tuple(r) for r in got] == sorted([('Hello, "World"', 1.5, "Drama,Comedy"), ("two\nlines", None, None),
                                              (None, 0.1, None)], key=lambda r: str(r[0]))


def test_empty_export_has_header(spark, tmp_path):
    path = str(tmp_path / "empty.csv")
    export_csv(spark.createDataFrame([], "a string, b int"), path)
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1 and open(files[0]).read().strip() == "a,b"
