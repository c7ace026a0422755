"""Data-quality checks on any table: keys, duplicates, column profiles, orphans.

All checks are aggregations, so they run as partial (map-side) aggregates
followed by one shuffle, and a key holding many rows is combined before it
crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.schemas import MARKER


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def row_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``n``, the number of copies, of every different row.

    Rows are told apart by a 128-bit fingerprint, so that only keys and fingerprints are shuffled. Hashes pass over NULLs;
    the list of NULL columns is therefore part of the fingerprint.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    halves = [F.xxhash64(F.lit(seed), nulls, *df.columns).alias(f"_half{seed}") for seed in (1, 2)]
    return df.select(*keys, *halves).groupBy(*keys, "_half1", "_half2").agg(F.count(F.lit(1)).alias("n"))


def key_check(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """One row: rows, distinct keys (NULL parts count as a value), rows with a
    NULL key part, keys held by two or more rows, exact repeated rows and
    whether the key is a valid primary key."""
    per_key = (row_versions(df, keys).groupBy(*keys)
               .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
               .withColumn("null_key", _any_null(keys)))
    return per_key.agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(F.when(F.col("null_key"), F.col("n")).otherwise(0)).alias("null_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        (F.sum("n") - F.sum("versions")).alias("exact_repeats"),
    ).select(F.lit(table_name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ["rows", "distinct_keys", "null_keys", "repeated_keys", "exact_repeats"]]
             ).withColumn("passes", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


def duplicate_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Every key held by two or more rows, with its copies and distinct versions.

    The first key part becomes ``key1`` and the second (if any) ``key2``; NULL
    key parts group together.
    """
    per_key = row_versions(df, keys).groupBy(*keys).agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    key2 = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
    return per_key.where(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(keys[0]).cast("string").alias("key1"), key2.alias("key2"),
        F.col("copies").cast("bigint").alias("copies"), F.col("versions").cast("bigint").alias("versions"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: NULLs, exact markers, blanks, padded values, non-ASCII
    values, longest value in characters and exact distinct non-NULL values.

    The table is unpivoted to (column, value) pairs so one aggregation covers
    every column.
    """
    cols = df.columns
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")
    v = F.col("value")
    blank = v.rlike(r"^ *\z")
    padded = ~blank & (v != F.lit(MARKER)) & v.rlike(r"^[ \t]|[ \t]\z")
    return long.groupBy("column_name").agg(
        F.count_if(v.isNull()).alias("null_cells"),
        F.count_if(v == F.lit(MARKER)).alias("marker_cells"),
        F.count_if(blank).alias("blank_cells"),
        F.count_if(padded).alias("padded_cells"),
        F.count_if(v.rlike("[^\\x00-\\x7F]")).alias("non_ascii_cells"),
        F.max(F.length(v)).alias("max_length"),
        F.count_distinct(v).alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "null_cells", "marker_cells", "blank_cells",
             "padded_cells", "non_ascii_cells", F.col("max_length").cast("int"), "distinct_values")


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key no parent row has (exact text match)."""
    parents = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull()).distinct()
    return child.where(F.col(child_key).isNotNull()).join(parents, [child_key], "left_anti")


def marker_audit(values: DataFrame, value_col: str, label: str, marker: str = MARKER) -> DataFrame:
    """Count values, values containing the marker anywhere and NULL values."""
    v = F.col(value_col)
    return values.agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(v.contains(marker)).alias("marker_values"),
        F.count_if(v.isNull()).alias("null_values"),
    ).select(F.lit(label).alias("audited_column"), "values", "marker_values", "null_values")
