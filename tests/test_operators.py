"""Generic operators on small made-up rows, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.scalars import parse_double, parse_int, round_half_up_exact, split_with_default
from reelhouse.operators.clean import clean_table, conform_to_schema, overlong_columns
from reelhouse.operators.merge import KeyCheckError, check_unique_keys, merge_upsert
from reelhouse.operators.rank import top_n_per_group
from reelhouse.plans import lenient, strict


def test_parsers(spark):
    vals = ["12", " 12 ", "+7", "-3", "1.5", "1e3", "NaN", "7,5", "", None, "99999999999", "\t4", ".5", "5."]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select("v", parse_int("v").alias("i"), parse_int("v", strip_spaces=True).alias("j"),
                    parse_double("v").alias("d")).collect()
    by = {r.v: r for r in got}
    assert by["12"].i == 12 and by[" 12 "].i is None and by[" 12 "].j == 12
    assert by["+7"].i == 7 and by["-3"].i == -3 and by["99999999999"].i is None
    assert by["1.5"].i is None and by["1e3"].i is None and by["1e3"].d == 1000.0
    assert by["NaN"].d is None and by["7,5"].d is None and by[""].d is None and by["\t4"].j is None
    assert by[".5"].d == 0.5 and by["5."].d == 5.0


def test_round_half_up_uses_exact_value(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal
    rnd = random.Random(7)
    # Values on a shortest-text half (x.xx5) are where text and exact value can disagree.
    vals = [1.005, 1.015, 2.675, 0.125, 22.19382, 0.0, 10.0 * 0.3]
    vals += [rnd.randrange(0, 100000) / 1000 for _ in range(3000)]
    vals += [rnd.randrange(0, 10000) / 100 + 0.005 for _ in range(2000)]
    vals += [rnd.uniform(0, 95) for _ in range(1000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)] + [(len(vals), None)], "i long, x double")
    got = {r.i: r.r for r in df.select("i", round_half_up_exact("x").alias("r")).collect()}
    for i, v in enumerate(vals):
        want = float(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[i] == want, (v, got[i], want)
    assert got[len(vals)] is None


def test_split_with_default(spark):
    df = spark.createDataFrame([("a,b",), (None,), ("a,,",), ("",)], "g string")
    assert [r.x for r in df.select(split_with_default("g").alias("x")).collect()] == \
        [["a", "b"], ["Unknown"], ["a", "", ""], [""]]


def test_clean_table_keeps_most_complete_and_is_order_free(spark):
    rows = [("t1", "2000", None, "x"), ("t1", "2000", "5", None), ("t1", " 1999 ", "5", "y"), ("t2", "NULL", "-1", "z"),
            ("t3", "\\N", " ", None)]
    df = spark.createDataFrame(rows, "k string, y string, r string, g string")
    a = clean_table(df, ["k"], int_cols=["y", "r"]).collect()
    b = clean_table(df.orderBy(F.desc("g")), ["k"], int_cols=["y", "r"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    by = {r.k: r for r in a}
    assert tuple(by["t1"]) == ("t1", 1999, 5, "y")
    assert "t2" not in by and tuple(by["t3"]) == ("t3", None, None, None)


def test_merge_upsert_flags_and_null_overwrite(spark):
    ts0, ts1 = dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 10)
    target = spark.createDataFrame([("a", 1.0, ts0, None), ("b", 2.0, ts0, ts0), (None, 3.0, ts0, None)],
                                   "k string, v double, DW_CreateDate timestamp_ntz, DW_UpdateDate timestamp_ntz")
    source = spark.createDataFrame([("a", None), ("c", 4.0), (None, 5.0)], "k string, v double")
    got = {r.k: tuple(r)[1:] for r in merge_upsert(target, source, ["k"], ts1).collect()}
    assert got == {"a": (None, ts0, ts1), "b": (2.0, ts0, ts0), "c": (4.0, ts1, None), None: (5.0, ts0, ts1)}


def test_check_unique_keys(spark):
    check_unique_keys(spark.createDataFrame([("a",), ("b",)], "k string"), ["k"])
    for rows in ([("a",), ("a",)], [(None,)]):
        try:
            check_unique_keys(spark.createDataFrame(rows, "k string"), ["k"])
            raise AssertionError("expected a key error")
        except KeyCheckError:
            pass


def test_top_n_per_group_total_order(spark):
    df = spark.createDataFrame([("g", "m2", 5.0), ("g", "m1", 5.0), ("g", "m3", None), ("h", "m4", 1.0)],
                               "grp string, id string, s double")
    top = top_n_per_group(df, ["grp"], [F.col("s").desc_nulls_last(), F.col("id")], 2, rank_col="rank")
    assert sorted(map(tuple, top.collect())) == [("g", "m1", 5.0, 1), ("g", "m2", 5.0, 2), ("h", "m4", 1.0, 1)]


def test_conform_and_widths(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("d", T.StringType())])
    df = spark.createDataFrame([("x", "12", "extra"), ("yy", "bad", "e")], "a string, n string, z string")
    out = conform_to_schema(df, schema, {"d": "dflt"})
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schema]
    assert [tuple(r) for r in out.collect()] == [("x", 12, "dflt"), ("yy", None, "dflt")]
    over = df.select(overlong_columns({"a": 1, "n": 3}).alias("o")).collect()
    assert [r.o for r in over] == [[], ["a"]]


def test_numbers_end_where_the_text_ends(spark):
    # Made-up cells: a line break after the digits is not part of a number.
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("1.5\n",)], "v string")
    from reelhouse.functions.scalars import parse_double, parse_int
    assert [tuple(r) for r in rows.select(parse_int("v"), parse_double("v")).collect()] == [
        (12, 12.0), (None, None), (None, None), (None, None)]


def test_tsv_cell_keeps_its_carriage_return(spark, tmp_path):
    from reelhouse.sources.raw import read_tsv
    (tmp_path / "r.tsv").write_bytes(b"tconst\taverageRating\tnumVotes\ntt1\t5\r0\t7\ntt2\t6\t8\r\n")
    assert [tuple(r) for r in read_tsv(spark, str(tmp_path / "r.tsv"), "title_ratings").collect()] == [
        ("tt1", "5\r0", "7"), ("tt2", "6", "8\r")]


@pytest.mark.parametrize("end", ["\n", ""])
def test_compressed_dump_keeps_every_row_and_character(spark, tmp_path, end):
    import gzip
    from reelhouse.sources.raw import read_tsv
    # Made-up cells: characters that a reader may take for a quote, an escape, a line break or nothing.
    rows = [("", "", ""), (" ", "", "\r"), ("\0a", '"b', "c"), ("\uffffa", "\\", "\\N"), ("'", '""', "\u2028"), ("a", "1", "")]
    text = "\n".join("\t".join(r) for r in [("tconst", "averageRating", "numVotes"), *rows]) + end
    (tmp_path / "r.tsv.gz").write_bytes(gzip.compress(text.encode()))
    assert [tuple(r) for r in read_tsv(spark, str(tmp_path / "r.tsv.gz"), "title_ratings").collect()] == [
        tuple(c or None for c in r) for r in rows]


def test_snapshot_date_without_rows_is_cleared(spark, tmp_path):
    import datetime as dt
    from reelhouse.sources.tables import read_snapshot, write_snapshot
    day, other = dt.date(2027, 1, 9), dt.date(2027, 1, 8)
    df = spark.createDataFrame([(1, day), (2, other)], "a int, ingestion_date date")
    write_snapshot(df, str(tmp_path / "t"), dates=[day])
    assert write_snapshot(df.where("false"), str(tmp_path / "t"), dates=[day]) == 0
    assert [r.a for r in read_snapshot(spark, str(tmp_path / "t"), schema=df.schema).collect()] == [2]


def test_credits_of_a_very_busy_person_are_split(spark):
    # Made-up credits, a third of them of one person.
    credits = spark.range(90_000).selectExpr(
        "concat('tt', id) as tconst", "if(id % 3 = 0, 'nm0', concat('nm', id)) as nconst", "'actor' as category",
        "int(id) as ordering", "repeat('x', 50) as job", "'' as characters", "date'2027-01-09' as ingestion_date")
    people = spark.range(90_000).selectExpr(
        "concat('nm', id) as nconst", "'Name' as primaryName", "'' as birthYear", "'' as deathYear", "'' as primaryProfession",
        "'' as knownForTitles", "date'2027-01-09' as ingestion_date")
    # Small limits, and as many tasks before the join as a large table has: a partition is split between them.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        for crew in (lenient.silver_cast_crew(credits, lenient.silver_names(people)), strict.silver_cast_crew(credits, people)):
            assert len(crew.collect()) == 90_000
            assert "skew=true" in crew._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_cleaning_sorts_rows_only_after_they_are_dealt_out(spark):
    # Made-up people of one snapshot; the constant date must not cause another shuffle.
    names = spark.range(4).selectExpr("concat('nm', id % 2) AS nconst", "'x' AS primaryName", "DATE'2027-01-09' AS ingestion_date")
    cleaned = clean_table(names, ["nconst"])
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)
    assert cleaned.count() == 2
