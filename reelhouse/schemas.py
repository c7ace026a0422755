"""Declared column lists, keys and widths of the raw dumps and result tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Missing-value marker of the dumps: the two characters backslash and N.
MARKER = "\\N"

# Values the lenient profile treats as missing.
LENIENT_NULL_MARKERS = (MARKER, "", " ", "NULL")

# Default run date of the lenient profile and run timestamp of the strict one.
DEFAULT_RUN_DATE = _dt.date(2027, 1, 9)
DEFAULT_RUN_TS = _dt.datetime(2027, 1, 10, 0, 0, 0)

# Raw dump tables: name -> column names in file order.
RAW_COLUMNS = {
    "title_basics": [
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres",
    ],
    "title_ratings": ["tconst", "averageRating", "numVotes"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "name_basics": [
        "nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
        "knownForTitles",
    ],
}

# Natural keys of the raw tables.
RAW_KEYS = {
    "title_basics": ["tconst"],
    "title_ratings": ["tconst"],
    "title_principals": ["tconst", "ordering"],
    "name_basics": ["nconst"],
}

# Dump file dataset names and the raw table each one feeds.
DATASET_TABLES = {
    "title.basics": "title_basics",
    "title.ratings": "title_ratings",
    "title.principals": "title_principals",
    "name.basics": "name_basics",
}

# Declared strict bronze widths in characters; columns not listed are unbounded.
STRICT_WIDTHS = {
    "tconst": 50, "nconst": 50, "titleType": 50, "category": 50,
    "isAdult": 10, "startYear": 10, "endYear": 10, "runtimeMinutes": 10,
    "averageRating": 10, "numVotes": 10, "ordering": 10, "birthYear": 10,
    "deathYear": 10,
}

# Bronze table names of the lenient profile, by raw table.
LENIENT_BRONZE_NAMES = {
    "title_basics": "title_basics",
    "title_ratings": "ratings",
    "title_principals": "principals",
    "name_basics": "names",
}


def raw_schema(table: str) -> T.StructType:
    """All-string, all-nullable schema of a raw dump table, never inferred."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def dataset_header(dataset: str) -> str:
    """Header line of a dump file of ``dataset``: its column names joined by tabs."""
    return "\t".join(RAW_COLUMNS[DATASET_TABLES[dataset]])
