"""Keyed upsert of a source into a stored table, and the key check before it.

Parquet tables have no MERGE, so the upsert is one full outer join on the key
with presence flags. Flags (not ``coalesce``) decide which side a value comes
from, so a NULL in the source overwrites the stored value.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyCheckError(ValueError):
    """A table that must be keyed has NULL or repeated keys."""


def check_unique_keys(df: DataFrame, keys: Sequence[str], allow_null: bool = False) -> None:
    """Raise unless every key occurs once (and, unless allowed, is not NULL)."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    bad = grouped.where(F.col("n") > 1)
    if not allow_null:
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        bad = grouped.where((F.col("n") > 1) | null_key)
    sample = bad.limit(3).collect()
    if sample:
        raise KeyCheckError(f"keys {list(keys)} are not unique or are NULL, e.g. {[r.asDict() for r in sample]}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], run_ts: _dt.datetime,
                 create_col: str = "DW_CreateDate", update_col: str = "DW_UpdateDate",
                 null_safe: bool = True, delete_missing: bool = False) -> DataFrame:
    """The whole new table after upserting ``source`` into ``target``.

    * a key in both: every source column overwrites, the create stamp stays,
      the update stamp becomes ``run_ts`` (changed or not);
    * a key only in the source: inserted with create stamp ``run_ts`` and a
      NULL update stamp;
    * a key only in the target: unchanged (dropped with ``delete_missing``).

    Keys are matched null-safely when ``null_safe``; then a NULL key in the
    source matches stored NULL keys.
    """
    value_cols = [c for c in source.columns if c not in keys]
    ts = F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("t_in"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns], F.lit(True).alias("s_in"))
    cond = None
    for k in keys:
        c = F.col(f"t_{k}").eqNullSafe(F.col(f"s_{k}")) if null_safe else F.col(f"t_{k}") == F.col(f"s_{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    s_in = F.col("s_in").isNotNull()
    t_in = F.col("t_in").isNotNull()
    cols = [F.when(s_in, F.col(f"s_{k}")).otherwise(F.col(f"t_{k}")).alias(k) for k in keys]
    cols += [F.when(s_in, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in value_cols]
    cols.append(F.when(t_in, F.col(f"t_{create_col}")).otherwise(ts).alias(create_col))
    cols.append(F.when(s_in & t_in, ts).when(t_in, F.col(f"t_{update_col}"))
                .otherwise(F.lit(None).cast("timestamp_ntz")).alias(update_col))
    out = j.select(*cols)
    if delete_missing:
        out = j.where(s_in).select(*cols)
    order = list(target.columns)
    return out.select(*order)
