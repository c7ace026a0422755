"""Raw dump tables and tab-separated dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schemas import MARKER, RAW_COLUMNS, raw_schema


class MissingTableError(FileNotFoundError):
    """An input table the job needs does not exist."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``root``; a missing table is an error
    naming it. ``columns`` prunes the scan to the columns a job needs."""
    path = table_path(root, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # Spark raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(f"input table {name!r} not found at {path}") from exc
        raise
    return df.select(*columns) if columns else df


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw dump table (all strings) in its declared column order."""
    return read_table(spark, root, table, RAW_COLUMNS[table])


def read_tsv(spark: SparkSession, paths: str | list[str], table: str, quoting: bool = False) -> DataFrame:
    """Read gzip or plain tab-separated dump files with a header line under the
    table's fixed all-string schema (never inferred).

    Quoting is off by default, so a stray double quote is ordinary text and
    cannot swallow the fields after it. Empty cells come back as NULL; values
    are not trimmed. Rows with too few or too many fields are kept, padded with
    NULL or cut to the declared columns. Only a line feed ends a row; a carriage
    return is part of its cell.

    Names ending in ``.gz``, of files or of folders of them, are parsed as one stream
    for each file, which costs less than parsing line by line and keeps rows of blank
    cells. It would keep a plain file from being split, so others are parsed by line,
    without blank lines.
    """
    reader = (spark.read.schema(raw_schema(table))
              .option("sep", "\t")
              .option("header", "true")
              .option("lineSep", "\n")
              .option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if not quoting:
        names = [paths] if isinstance(paths, str) else paths
        # The reader wants some quote: no cell holds a tab. At the end of a file it may take an empty cell for one.
        reader = (reader.option("quote", "\t").option("nullValue", "\t")
                  .option("multiLine", all(name.rstrip("/").endswith(".gz") for name in names)))
    return reader.csv(paths)


def read_tsv_verbatim(spark: SparkSession, paths: str | list[str], table: str) -> DataFrame:
    """Dump files read with quoting off and every missing cell filled with the
    marker, the way the strict bronze load stores them."""
    df = read_tsv(spark, paths, table, quoting=False)
    return df.select(*[F.coalesce(F.col(c), F.lit(MARKER)).alias(c) for c in RAW_COLUMNS[table]])
