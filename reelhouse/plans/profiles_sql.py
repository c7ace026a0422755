"""Expected-result SQL (DuckDB dialect) for the comparison of both rule sets and for movie documents."""

from reelhouse.plans.lenient_sql import LENIENT_SILVER_CTES
from reelhouse.plans.strict_sql import STRICT_SILVER_CTES

PROFILE_RECONCILIATION_SQL = f"""
WITH soft AS (SELECT * FROM (WITH {LENIENT_SILVER_CTES}
  SELECT m.tconst AS id, r.averageRating AS rating, r.numVotes AS votes FROM silver_movies m JOIN silver_ratings r ON m.tconst = r.tconst)),
hard AS (SELECT * FROM (WITH {STRICT_SILVER_CTES}
  SELECT m.movie_id AS id, r.average_rating AS rating, r.num_votes AS votes FROM silver_movies m JOIN silver_ratings r ON m.movie_id = r.movie_id)),
best_titles AS (SELECT * FROM (WITH {STRICT_SILVER_CTES} SELECT * FROM movies_best)),
best_ratings AS (SELECT * FROM (WITH {STRICT_SILVER_CTES} SELECT * FROM ratings_best)),
""" + r"""
whole AS (SELECT s.id, t.tconst AS title_id, t.primaryTitle,
    CASE WHEN regexp_full_match(trim(t.startYear, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(t.startYear, ' ') AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(trim(t.runtimeMinutes, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(t.runtimeMinutes, ' ') AS INTEGER) END AS runtime,
    CASE WHEN regexp_full_match(trim(r.averageRating, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(r.averageRating, ' ') AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(trim(r.numVotes, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.numVotes, ' ') AS INTEGER) END AS votes
  FROM soft s LEFT JOIN best_titles t ON t.tconst = s.id LEFT JOIN best_ratings r ON r.tconst = s.id),
broken AS (SELECT id, list_filter([
    CASE WHEN title_id IS NULL THEN 'type' END,
    CASE WHEN title_id IS NOT NULL AND NOT coalesce(year >= 2000, false) THEN 'year' END,
    CASE WHEN title_id IS NOT NULL AND NOT coalesce(runtime > 0, false) THEN 'runtime' END,
    CASE WHEN title_id IS NOT NULL AND NOT coalesce(length(rtrim(primaryTitle, ' ')) BETWEEN 1 AND 1000, false) THEN 'title' END,
    CASE WHEN NOT coalesce(rating BETWEEN 0 AND 10, false) THEN 'rating' END,
    CASE WHEN NOT coalesce(votes >= 0, false) THEN 'votes' END], lambda x: x IS NOT NULL) AS rules FROM whole)
SELECT coalesce(s.id, h.id) AS movie_id,
  CASE WHEN h.id IS NULL THEN 'lenient_only' WHEN s.id IS NULL THEN 'strict_only'
       WHEN s.rating IS NOT DISTINCT FROM h.rating AND s.votes IS NOT DISTINCT FROM h.votes THEN 'same' ELSE 'differs' END AS outcome,
  CASE WHEN h.id IS NULL THEN b.rules END AS strict_failures, s.rating AS lenient_rating, s.votes AS lenient_votes,
  h.rating AS strict_rating, h.votes AS strict_votes
FROM soft s FULL OUTER JOIN hard h ON s.id = h.id LEFT JOIN broken b ON b.id = s.id
"""

# One row for each credit of a document, with its place in the list; one without a place for an empty list.
MOVIE_DOCUMENT_CREDITS_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT m.tconst AS movie_id, m.primaryTitle AS title, m.startYear AS year, m.runtimeMinutes AS runtime_minutes, m.genres,
  r.averageRating AS average_rating, r.numVotes AS num_votes, s.popularity_score,
  CASE WHEN p.tconst IS NOT NULL THEN row_number() OVER (PARTITION BY m.tconst ORDER BY p.ordering NULLS LAST) - 1 END::INTEGER AS place,
  p.ordering, p.nconst AS person_id, n.primaryName AS person_name, p.category, p.characters
FROM silver_movies m LEFT JOIN silver_ratings r ON r.tconst = m.tconst LEFT JOIN popularity s ON s.movie_id = m.tconst
  LEFT JOIN silver_principals p ON p.tconst = m.tconst LEFT JOIN silver_names n ON n.nconst = p.nconst
"""
