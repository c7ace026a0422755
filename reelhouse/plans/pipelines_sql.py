"""Expected-result SQL (DuckDB dialect) for the strict bronze refresh and the strict
daily run at 2027-01-10 00:00:00, over the raw and state tables."""

from reelhouse.plans.strict_sql import (
    POPULARITY_STRICT_MERGE_SQL,
    STRICT_SILVER_CTES,
    TOP_BY_GENRE_STRICT_MERGE_SQL,
    TOP_DIRECTORS_STRICT_MERGE_SQL,
)
from reelhouse.schemas import RAW_COLUMNS, STRICT_WIDTHS


def _refresh(table: str) -> str:
    checks = [f"length(CASE WHEN {c} IS NULL OR {c} = '' THEN '\\N' ELSE {c} END) > {STRICT_WIDTHS[c]}"
              for c in RAW_COLUMNS[table] if c in STRICT_WIDTHS]
    over = " OR ".join(checks) if checks else "false"
    return (f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE NOT ({over})) AS loaded_rows, "
            f"count(*) FILTER (WHERE {over}) AS rejected_rows FROM {table}")


BRONZE_REFRESH_LOAD_SQL = " UNION ALL ".join(_refresh(t) for t in RAW_COLUMNS)

STRICT_DAILY_RUN_SQL = " UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, table_name, loaded_rows AS row_count FROM ({_refresh(t)})" for t in RAW_COLUMNS]
    + [f"SELECT 'silver', '{name}', count(*) FROM (WITH {STRICT_SILVER_CTES} SELECT * FROM {cte})"
       for name, cte in (("movies", "silver_movies"), ("ratings", "silver_ratings"),
                         ("cast_crew", "silver_cast_crew"), ("error_log", "error_log"))]
    + [f"SELECT 'gold', '{name}', count(*) FROM ({sql})"
       for name, sql in (("movie_popularity", POPULARITY_STRICT_MERGE_SQL),
                         ("top_movies_by_genre_table", TOP_BY_GENRE_STRICT_MERGE_SQL),
                         ("director_analytics_table", TOP_DIRECTORS_STRICT_MERGE_SQL))])
