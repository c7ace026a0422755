"""Joins with keys that may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``lookup``, so that the rows of one frequent key can be spread over many tasks.

    Adaptive execution measures each shuffled partition and splits large ones, but only where both sides are shuffled for
    this very join. A side that an earlier step has already dealt out by the keys is not, and a frequent key then fills one
    task. The hash of the keys as one more key fits no earlier dealing, so both sides are shuffled anew.
    """
    hashed = lambda df: df.withColumn("_keys", F.xxhash64(*keys))
    return hashed(rows).join(hashed(lookup), [*keys, "_keys"], how).drop("_keys")
