"""Deduplication: keep one row per key under a total order.

``keep_best_per_key`` filters ``row_number() = 1`` over a window, which
Spark plans as a window group limit on both sides of the shuffle: every map
task first keeps only its best row per key, so a key holding a large share of
the rows sends one row per task across the network, not all of them.
For that a map task sorts all its rows, which is in vain where keys hold few rows:
so rows can be dealt out first by columns that few of them share, and are sorted only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last_ascending(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def keep_best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], deal_by: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys`` (NULL keys form their own group): the first under ``order``.

    ``deal_by`` are those of the keys whose values are rare together. A constant, such as the date of a
    single snapshot, is best left out: Spark would not see that rows are dealt out as the keys need.
    """
    if deal_by:
        df = df.repartition(*deal_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
