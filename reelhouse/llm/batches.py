"""Arrow batches of texts in slices small enough for a worker's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_ROWS = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's values, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def with_columns(df: DataFrame, fields: list[StructField],
                 make: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """``df`` with columns computed from slices of its rows.

    ``make`` runs once in each task and returns the function that computes the
    new columns. Columns of the same names are replaced.
    """
    names = {f.name for f in fields}
    kept = [c for c in df.columns if c not in names]
    schema = StructType([f for f in df.schema.fields if f.name in kept] + fields)

    def run(batches):
        compute = make()
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in kept] + compute(part), names=kept + [f.name for f in fields])

    return df.mapInArrow(run, schema)


def unused_names(df: DataFrame, number: int) -> list[str]:
    """``number`` names for passing columns that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    return list(islice((n for n in map("passing{}".format, count()) if n not in taken), number))
