"""Expected-result SQL (DuckDB dialect) for the cleanup of the stored gold tables."""

from reelhouse.plans.strict_sql import STRICT_SILVER_CTES

# The chart and director sources follow from the popularity table as it is after its own cleanup.
_CLEANED_CTES = STRICT_SILVER_CTES.replace("merged_pop AS (", "upserted_pop AS (").replace("genre_source AS (", """merged_pop AS (
  SELECT * FROM upserted_pop WHERE movie_id IN (SELECT movie_id FROM pop_source) OR NOT EXISTS (FROM pop_source)
),
genre_source AS (""")

GOLD_STALE_CLEANUP_SQL = "WITH " + _CLEANED_CTES + """
SELECT 'popularity' AS table_name, NULL::VARCHAR AS genre, movie_id AS item, popularity_score AS score, DW_CreateDate, DW_UpdateDate
FROM popularity_state t
WHERE EXISTS (FROM pop_source) AND NOT EXISTS (FROM pop_source s WHERE s.movie_id = t.movie_id)
UNION ALL
SELECT 'top_by_genre', genre, movie_id, popularity_score, DW_CreateDate, DW_UpdateDate
FROM genre_top_state t
WHERE EXISTS (FROM genre_source) AND NOT EXISTS (FROM genre_source s WHERE s.genre = t.genre AND s.movie_id = t.movie_id)
UNION ALL
SELECT 'top_directors', NULL, director, avg_popularity_score, DW_CreateDate, DW_UpdateDate
FROM director_state t
WHERE EXISTS (FROM director_source) AND NOT EXISTS (FROM director_source s WHERE s.director IS NOT DISTINCT FROM t.director)
"""
