"""Rankings: best N per group and global top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str | Column], order: Sequence[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows per group under ``order`` (a total order).

    The rank is compared with a literal, so Spark limits each group on the map
    side before the shuffle; a few large groups (genres) stay cheap. The rank is
    kept as ``rank_col`` when given.
    """
    name = rank_col or "__rank"
    w = Window.partitionBy(*group_cols).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(n))
    return out if rank_col else out.drop(name)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global best ``k`` rows (planned as a take-ordered over partial top-k)."""
    return df.orderBy(*order).limit(k)
