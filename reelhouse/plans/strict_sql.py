"""Expected-result SQL (DuckDB dialect) for the strict datasets at run timestamp
2027-01-10 00:00:00, over the raw and stored tables registered as views.

Tests run both these statements and the Spark datasets and compare the rows.
"""

STRICT_SILVER_CTES = r"""
staged_movies AS (
  SELECT tconst, primaryTitle, startYear, runtimeMinutes, genres FROM title_basics WHERE titleType = 'movie'
),
movies_best AS (
  SELECT * FROM staged_movies
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY
    (primaryTitle IS NOT NULL AND primaryTitle <> '')::INT
    + (startYear IS NOT NULL AND startYear <> '\N')::INT
    + (runtimeMinutes IS NOT NULL AND runtimeMinutes <> '\N')::INT
    + (genres IS NOT NULL AND genres <> '\N')::INT DESC,
    primaryTitle ASC NULLS LAST, startYear ASC NULLS LAST, runtimeMinutes ASC NULLS LAST,
    genres ASC NULLS LAST) = 1
),
silver_movies AS (
  SELECT movie_id, title, year, runtime_minutes, genres, TIMESTAMP '2027-01-10 00:00:00' AS DW_CreateDate
  FROM (SELECT tconst AS movie_id, primaryTitle AS title,
          CASE WHEN regexp_full_match(trim(startYear, ' '), '[+-]?[0-9]+')
               THEN TRY_CAST(trim(startYear, ' ') AS INTEGER) END AS year,
          CASE WHEN regexp_full_match(trim(runtimeMinutes, ' '), '[+-]?[0-9]+')
               THEN TRY_CAST(trim(runtimeMinutes, ' ') AS INTEGER) END AS runtime_minutes,
          nullif(genres, '\N') AS genres
        FROM movies_best)
  WHERE year >= 2000 AND runtime_minutes > 0 AND length(rtrim(title, ' ')) BETWEEN 1 AND 1000
),
ratings_best AS (
  SELECT tconst, averageRating, numVotes FROM title_ratings
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY
    (averageRating IS NOT NULL AND averageRating <> '\N')::INT
    + (numVotes IS NOT NULL AND numVotes <> '\N')::INT DESC,
    averageRating ASC NULLS LAST, numVotes ASC NULLS LAST) = 1
),
ratings_typed AS (
  SELECT tconst,
    CASE WHEN regexp_full_match(trim(averageRating, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(averageRating, ' ') AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(trim(numVotes, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(numVotes, ' ') AS INTEGER) END AS votes
  FROM title_ratings
),
silver_ratings AS (
  SELECT movie_id, average_rating, num_votes, TIMESTAMP '2027-01-10 00:00:00' AS DW_CreateDate
  FROM (SELECT tconst AS movie_id,
          CASE WHEN regexp_full_match(trim(averageRating, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN TRY_CAST(trim(averageRating, ' ') AS DOUBLE) END AS average_rating,
          CASE WHEN regexp_full_match(trim(numVotes, ' '), '[+-]?[0-9]+')
               THEN TRY_CAST(trim(numVotes, ' ') AS INTEGER) END AS num_votes
        FROM ratings_best)
  WHERE average_rating BETWEEN 0 AND 10 AND num_votes >= 0
),
staged_crew AS (
  SELECT p.tconst AS movie_id, p.nconst AS person_id, n.primaryName AS person_name, p.category AS role
  FROM title_principals p LEFT JOIN name_basics n ON p.nconst = n.nconst
),
silver_cast_crew AS (
  SELECT movie_id, person_id, nullif(person_name, '\N') AS person_name, nullif(role, '\N') AS role,
         TIMESTAMP '2027-01-10 00:00:00' AS DW_CreateDate
  FROM (SELECT * FROM staged_crew
        QUALIFY row_number() OVER (PARTITION BY movie_id, person_id ORDER BY
          (person_name IS NOT NULL AND person_name <> '\N')::INT + (role IS NOT NULL AND role <> '\N')::INT DESC,
          coalesce(role = 'director', false) DESC, person_name ASC NULLS LAST, role ASC NULLS LAST) = 1)
  WHERE length(rtrim(person_name, ' ')) BETWEEN 1 AND 500
),
error_log AS (
  SELECT 'load_silver' AS proc_name, tconst AS error_row, 'Duplicate movie_id detected' AS error_desc,
         TIMESTAMP '2027-01-10 00:00:00' AS "timestamp"
  FROM staged_movies GROUP BY tconst HAVING count(*) > 1
  UNION ALL
  SELECT 'load_silver', tconst, 'Invalid year or runtime (including 0 or negative), or title length',
         TIMESTAMP '2027-01-10 00:00:00'
  FROM (SELECT *,
          CASE WHEN regexp_full_match(trim(startYear, ' '), '[+-]?[0-9]+')
               THEN TRY_CAST(trim(startYear, ' ') AS INTEGER) END AS y,
          CASE WHEN regexp_full_match(trim(runtimeMinutes, ' '), '[+-]?[0-9]+')
               THEN TRY_CAST(trim(runtimeMinutes, ' ') AS INTEGER) END AS rt
        FROM staged_movies)
  WHERE coalesce(y IS NULL OR y < 2000 OR rt <= 0 OR primaryTitle IS NULL
                 OR length(rtrim(primaryTitle, ' ')) NOT BETWEEN 1 AND 1000, false)
  UNION ALL
  SELECT 'load_silver', tconst, 'Invalid average_rating or num_votes', TIMESTAMP '2027-01-10 00:00:00'
  FROM ratings_typed WHERE coalesce(rating IS NULL OR rating NOT BETWEEN 0 AND 10 OR votes < 0, false)
  UNION ALL
  SELECT 'load_silver', person_id, 'Unmatched nconst in name_basics', TIMESTAMP '2027-01-10 00:00:00'
  FROM staged_crew WHERE person_name IS NULL
),
pop_source AS (
  SELECT m.movie_id, m.title, r.average_rating, r.num_votes,
         round(r.average_rating * log10(nullif(r.num_votes, 0)), 2) AS popularity_score
  FROM silver_movies m JOIN silver_ratings r ON m.movie_id = r.movie_id
),
merged_pop AS (
  SELECT coalesce(s.movie_id, t.movie_id) AS movie_id,
    CASE WHEN s.movie_id IS NOT NULL THEN s.title ELSE t.title END AS title,
    CASE WHEN s.movie_id IS NOT NULL THEN s.average_rating ELSE t.average_rating END AS average_rating,
    CASE WHEN s.movie_id IS NOT NULL THEN s.num_votes ELSE t.num_votes END AS num_votes,
    CASE WHEN s.movie_id IS NOT NULL THEN s.popularity_score ELSE t.popularity_score END AS popularity_score,
    CASE WHEN t.movie_id IS NOT NULL THEN t.DW_CreateDate ELSE TIMESTAMP '2027-01-10 00:00:00' END AS DW_CreateDate,
    CASE WHEN t.movie_id IS NOT NULL AND s.movie_id IS NOT NULL THEN TIMESTAMP '2027-01-10 00:00:00'
         WHEN t.movie_id IS NOT NULL THEN t.DW_UpdateDate END AS DW_UpdateDate
  FROM popularity_state t FULL OUTER JOIN pop_source s ON t.movie_id = s.movie_id
),
genre_source AS (
  SELECT genre, movie_id, title, popularity_score, num_votes FROM (
    SELECT DISTINCT trim(g.tok, ' ') AS genre, p.movie_id, p.title, p.popularity_score, r.num_votes
    FROM merged_pop p JOIN silver_movies m ON p.movie_id = m.movie_id
         JOIN silver_ratings r ON p.movie_id = r.movie_id,
         unnest(string_split(m.genres, ',')) AS g(tok)
    WHERE r.num_votes >= 5000)
  QUALIFY row_number() OVER (PARTITION BY genre ORDER BY popularity_score DESC NULLS LAST, movie_id) <= 10
),
director_source AS (
  SELECT director, avg_popularity_score, movie_count FROM (
    SELECT c.person_name AS director,
      CASE WHEN count(p.popularity_score) > 0 THEN
        ((2 * sum(round(p.popularity_score * 100)::BIGINT) + count(p.popularity_score))
          // (2 * count(p.popularity_score))) / 100.0 END AS avg_popularity_score,
      count(DISTINCT c.movie_id)::INTEGER AS movie_count
    FROM silver_cast_crew c JOIN merged_pop p ON c.movie_id = p.movie_id
         JOIN silver_movies m ON c.movie_id = m.movie_id
    WHERE c.role = 'director' AND m.year >= 2000
    GROUP BY c.person_name HAVING count(DISTINCT c.movie_id) >= 3)
  ORDER BY avg_popularity_score DESC NULLS LAST, director ASC NULLS LAST LIMIT 5
)
"""

SILVER_MOVIES_STRICT_SQL = "WITH " + STRICT_SILVER_CTES + "SELECT * FROM silver_movies"
SILVER_RATINGS_STRICT_SQL = "WITH " + STRICT_SILVER_CTES + "SELECT * FROM silver_ratings"
SILVER_CAST_CREW_STRICT_SQL = "WITH " + STRICT_SILVER_CTES + "SELECT * FROM silver_cast_crew"
SILVER_ERROR_LOG_SQL = "WITH " + STRICT_SILVER_CTES + "SELECT * FROM error_log"
POPULARITY_STRICT_MERGE_SQL = "WITH " + STRICT_SILVER_CTES + "SELECT * FROM merged_pop"

TOP_BY_GENRE_STRICT_MERGE_SQL = "WITH " + STRICT_SILVER_CTES + """
SELECT coalesce(s.genre, t.genre) AS genre, coalesce(s.movie_id, t.movie_id) AS movie_id,
  CASE WHEN s.movie_id IS NOT NULL THEN s.title ELSE t.title END AS title,
  CASE WHEN s.movie_id IS NOT NULL THEN s.popularity_score ELSE t.popularity_score END AS popularity_score,
  CASE WHEN s.movie_id IS NOT NULL THEN s.num_votes ELSE t.num_votes END AS num_votes,
  CASE WHEN t.movie_id IS NOT NULL THEN t.DW_CreateDate ELSE TIMESTAMP '2027-01-10 00:00:00' END AS DW_CreateDate,
  CASE WHEN t.movie_id IS NOT NULL AND s.movie_id IS NOT NULL THEN TIMESTAMP '2027-01-10 00:00:00'
       WHEN t.movie_id IS NOT NULL THEN t.DW_UpdateDate END AS DW_UpdateDate
FROM genre_top_state t FULL OUTER JOIN genre_source s ON t.genre = s.genre AND t.movie_id = s.movie_id
"""

TOP_DIRECTORS_STRICT_MERGE_SQL = "WITH " + STRICT_SILVER_CTES + """
SELECT CASE WHEN s.hit THEN s.director ELSE t.director END AS director,
  CASE WHEN s.hit THEN s.avg_popularity_score ELSE t.avg_popularity_score END AS avg_popularity_score,
  CASE WHEN s.hit THEN s.movie_count ELSE t.movie_count END AS movie_count,
  CASE WHEN t.hit THEN t.DW_CreateDate ELSE TIMESTAMP '2027-01-10 00:00:00' END AS DW_CreateDate,
  CASE WHEN t.hit AND s.hit THEN TIMESTAMP '2027-01-10 00:00:00' WHEN t.hit THEN t.DW_UpdateDate END AS DW_UpdateDate
FROM (SELECT *, true AS hit FROM director_state) t
FULL OUTER JOIN (SELECT *, true AS hit FROM director_source) s ON t.director IS NOT DISTINCT FROM s.director
"""

TOP_BY_GENRE_RATING_SQL = "WITH " + STRICT_SILVER_CTES + """
SELECT genre, movie_id, title, year, runtime_minutes, average_rating, num_votes, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY average_rating DESC NULLS LAST,
         num_votes DESC NULLS LAST, year DESC NULLS LAST, movie_id ASC NULLS LAST) AS rank
  FROM (SELECT DISTINCT trim(g.tok, ' ') AS genre, m.movie_id, m.title, m.year, m.runtime_minutes,
               r.average_rating, r.num_votes
        FROM silver_movies m JOIN silver_ratings r ON m.movie_id = r.movie_id,
             unnest(string_split(m.genres, ',')) AS g(tok)
        WHERE r.average_rating >= 0)
  WHERE genre <> '')
WHERE rank <= 10
"""

TOP_BY_GENRE_PREVIEW_SQL = "WITH " + STRICT_SILVER_CTES + """, ranking AS (
SELECT genre, movie_id, title, year, runtime_minutes, average_rating, num_votes, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY average_rating DESC NULLS LAST,
         num_votes DESC NULLS LAST, year DESC NULLS LAST, movie_id ASC NULLS LAST) AS rank
  FROM (SELECT DISTINCT trim(g.tok, ' ') AS genre, m.movie_id, m.title, m.year, m.runtime_minutes,
               r.average_rating, r.num_votes
        FROM silver_movies m JOIN silver_ratings r ON m.movie_id = r.movie_id,
             unnest(string_split(m.genres, ',')) AS g(tok)
        WHERE r.average_rating >= 0)
  WHERE genre <> '')
WHERE rank <= 10)
SELECT * FROM ranking ORDER BY genre, rank LIMIT 5
"""

LOAD_METRICS_SQL = "WITH " + STRICT_SILVER_CTES + r""",
movie_groups AS (SELECT tconst, count(*) AS n FROM staged_movies GROUP BY tconst),
rating_groups AS (SELECT tconst, count(*) AS n FROM title_ratings GROUP BY tconst),
crew_groups AS (SELECT movie_id, person_id, count(*) AS n FROM staged_crew GROUP BY movie_id, person_id)
SELECT 'movies' AS entity, (SELECT sum(n) FROM movie_groups)::BIGINT AS staged_rows,
  (SELECT count(*) FROM movie_groups) AS distinct_keys, (SELECT count(*) FROM silver_movies) AS loaded_rows,
  (SELECT count(*) FROM error_log WHERE error_desc LIKE 'Invalid year%') AS logged_rows,
  (SELECT count(*) FROM movie_groups g WHERE g.tconst NOT IN (SELECT movie_id FROM silver_movies)
     AND NOT EXISTS (SELECT 1 FROM error_log e WHERE e.error_desc LIKE 'Invalid year%' AND e.error_row = g.tconst))
     AS unlogged_keys
UNION ALL
SELECT 'ratings', (SELECT sum(n) FROM rating_groups)::BIGINT, (SELECT count(*) FROM rating_groups),
  (SELECT count(*) FROM silver_ratings),
  (SELECT count(*) FROM error_log WHERE error_desc LIKE 'Invalid average%'),
  (SELECT count(*) FROM rating_groups g WHERE g.tconst NOT IN (SELECT movie_id FROM silver_ratings)
     AND NOT EXISTS (SELECT 1 FROM error_log e WHERE e.error_desc LIKE 'Invalid average%' AND e.error_row = g.tconst))
UNION ALL
SELECT 'cast_crew', (SELECT sum(n) FROM crew_groups)::BIGINT, (SELECT count(*) FROM crew_groups),
  (SELECT count(*) FROM silver_cast_crew),
  (SELECT count(*) FROM error_log WHERE error_desc LIKE 'Unmatched%'),
  (SELECT count(*) FROM crew_groups g
   WHERE NOT EXISTS (SELECT 1 FROM silver_cast_crew s WHERE s.movie_id = g.movie_id
                     AND s.person_id IS NOT DISTINCT FROM g.person_id)
     AND NOT EXISTS (SELECT 1 FROM error_log e WHERE e.error_desc LIKE 'Unmatched%' AND e.error_row IS NOT DISTINCT FROM g.person_id))
"""

# The popularity table after merging the same day twice (2027-01-10, then 2027-01-11).
STRICT_MERGE_RERUN_SQL = "WITH " + STRICT_SILVER_CTES + """
SELECT movie_id, title, average_rating, num_votes, popularity_score, DW_CreateDate,
       CASE WHEN movie_id IN (SELECT movie_id FROM pop_source) THEN TIMESTAMP '2027-01-11 00:00:00'
            ELSE DW_UpdateDate END AS DW_UpdateDate
FROM merged_pop
"""
