"""Cleaning steps of the lenient profile and the generic cleaner built from them.

Each step is one ``select`` (or one filter) so Catalyst collapses the chain
into a single projection inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.scalars import nullify_markers, parse_double, parse_int
from reelhouse.operators.dedup import keep_best_per_key, nulls_last_ascending
from reelhouse.schemas import LENIENT_NULL_MARKERS


def _string_cols(df: DataFrame, exclude: Iterable[str]) -> set[str]:
    skip = set(exclude)
    return {f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip}


def normalize_nulls(df: DataFrame, markers: Sequence[str] = LENIENT_NULL_MARKERS,
                    exclude: Iterable[str] = ("ingestion_date",)) -> DataFrame:
    """Turn values equal to one of ``markers`` into NULL in every string column."""
    cols = _string_cols(df, exclude)
    return df.select(*[nullify_markers(c, markers).alias(c) if c in cols else F.col(c) for c in df.columns])


def trim_strings(df: DataFrame, exclude: Iterable[str] = ("ingestion_date",)) -> DataFrame:
    """Remove outer spaces (not tabs) from every string column."""
    cols = _string_cols(df, exclude)
    return df.select(*[F.trim(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def cast_numeric(df: DataFrame, int_cols: Iterable[str] = (), double_cols: Iterable[str] = ()) -> DataFrame:
    """Parse listed columns as int or double; unparsable text becomes NULL."""
    ints, doubles = set(int_cols), set(double_cols)

    def conv(c: str) -> Column:
        if c in ints:
            return parse_int(c).alias(c)
        if c in doubles:
            return parse_double(c).alias(c)
        return F.col(c)

    return df.select(*[conv(c) for c in df.columns])


def filter_non_negative(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is NULL or >= 0."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c).isNull() | (F.col(c) >= 0))
    return df.where(cond)


def completeness_score(cols: Sequence[str]) -> Column:
    """Number of non-NULL values among ``cols`` (0 for no columns)."""
    score = F.lit(0)
    for c in cols:
        score = score + F.col(c).isNotNull().cast("int")
    return score


def clean_table(df: DataFrame, keys: Sequence[str], int_cols: Iterable[str] = (),
                double_cols: Iterable[str] = (), score_cols: Sequence[str] | None = None,
                markers: Sequence[str] = LENIENT_NULL_MARKERS,
                date_col: str = "ingestion_date") -> DataFrame:
    """The lenient cleaner: markers to NULL, trim, parse numbers, drop negative
    numbers, then keep the most complete row per key (and date).

    Ties between equally complete rows go to the row smallest in the other
    columns, in table order, NULLs last, so the result does not depend on the
    input order.
    """
    int_cols, double_cols = list(int_cols), list(double_cols)
    has_date = date_col in df.columns
    protected = list(keys) + ([date_col] if has_date else [])
    out = normalize_nulls(df, markers, exclude=[date_col])
    out = trim_strings(out, exclude=[date_col])
    out = cast_numeric(out, int_cols, double_cols)
    out = filter_non_negative(out, int_cols + double_cols)
    others = [c for c in df.columns if c not in protected]
    score_cols = list(score_cols) if score_cols is not None else others
    group = list(keys) + ([date_col] if has_date else [])
    order = [completeness_score(score_cols).desc()] + nulls_last_ascending(others)
    return keep_best_per_key(out, group, order, deal_by=keys)


def conform_to_schema(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Fit rows to a declared table: its columns in order, each cast to its type
    (unparsable values become NULL) and columns the input lacks filled with
    their default (NULL when none). Input columns the table lacks are dropped."""
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(field.name)
            cols.append((src if df.schema[field.name].dataType == field.dataType
                         else src.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def overlong_columns(widths: dict[str, int]) -> Column:
    """Names of the columns whose value is longer than its declared width."""
    checks = [F.when(F.length(c) > w, F.lit(c)) for c, w in widths.items()]
    return F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")
