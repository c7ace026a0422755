"""Expected-result SQL (DuckDB dialect) for the lenient datasets of run date 2027-01-09.

Each constant states, over the raw tables registered as views under their
names, what the matching Spark dataset returns. Tests run both and compare.
The CTE constants are the shared building blocks of the full queries.
"""

# Lenient cleaning of the four raw tables: markers to NULL, outer spaces
# trimmed, numbers parsed, negative numbers dropped, most complete row per key.
LENIENT_SILVER_CTES = r"""
movies_clean AS (
  SELECT tconst, titleType, primaryTitle, originalTitle, isAdult,
         CASE WHEN regexp_full_match(startYear, '[+-]?[0-9]+') THEN TRY_CAST(startYear AS INTEGER) END AS startYear,
         endYear,
         CASE WHEN regexp_full_match(runtimeMinutes, '[+-]?[0-9]+') THEN TRY_CAST(runtimeMinutes AS INTEGER) END AS runtimeMinutes,
         genres
  FROM (SELECT
      trim(CASE WHEN tconst IN ('\N', '', ' ', 'NULL') THEN NULL ELSE tconst END, ' ') AS tconst,
      trim(CASE WHEN titleType IN ('\N', '', ' ', 'NULL') THEN NULL ELSE titleType END, ' ') AS titleType,
      trim(CASE WHEN primaryTitle IN ('\N', '', ' ', 'NULL') THEN NULL ELSE primaryTitle END, ' ') AS primaryTitle,
      trim(CASE WHEN originalTitle IN ('\N', '', ' ', 'NULL') THEN NULL ELSE originalTitle END, ' ') AS originalTitle,
      trim(CASE WHEN isAdult IN ('\N', '', ' ', 'NULL') THEN NULL ELSE isAdult END, ' ') AS isAdult,
      trim(CASE WHEN startYear IN ('\N', '', ' ', 'NULL') THEN NULL ELSE startYear END, ' ') AS startYear,
      trim(CASE WHEN endYear IN ('\N', '', ' ', 'NULL') THEN NULL ELSE endYear END, ' ') AS endYear,
      trim(CASE WHEN runtimeMinutes IN ('\N', '', ' ', 'NULL') THEN NULL ELSE runtimeMinutes END, ' ') AS runtimeMinutes,
      trim(CASE WHEN genres IN ('\N', '', ' ', 'NULL') THEN NULL ELSE genres END, ' ') AS genres
    FROM title_basics) n
),
movies_dedup AS (
  SELECT * FROM movies_clean
  WHERE (startYear IS NULL OR startYear >= 0) AND (runtimeMinutes IS NULL OR runtimeMinutes >= 0)
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY
    (titleType IS NOT NULL)::INT + (primaryTitle IS NOT NULL)::INT + (originalTitle IS NOT NULL)::INT
    + (isAdult IS NOT NULL)::INT + (startYear IS NOT NULL)::INT + (endYear IS NOT NULL)::INT
    + (runtimeMinutes IS NOT NULL)::INT + (genres IS NOT NULL)::INT DESC,
    titleType ASC NULLS LAST, primaryTitle ASC NULLS LAST, originalTitle ASC NULLS LAST,
    isAdult ASC NULLS LAST, startYear ASC NULLS LAST, endYear ASC NULLS LAST,
    runtimeMinutes ASC NULLS LAST, genres ASC NULLS LAST) = 1
),
silver_movies AS (
  SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes,
         CASE WHEN genres IS NULL THEN ['Unknown'] ELSE string_split(genres, ',') END AS genres,
         DATE '2027-01-09' AS ingestion_date
  FROM movies_dedup WHERE titleType = 'movie' AND startYear >= 2000
),
ratings_clean AS (
  SELECT tconst,
         CASE WHEN regexp_full_match(averageRating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(averageRating AS DOUBLE) END AS averageRating,
         CASE WHEN regexp_full_match(numVotes, '[+-]?[0-9]+') THEN TRY_CAST(numVotes AS INTEGER) END AS numVotes
  FROM (SELECT
      trim(CASE WHEN tconst IN ('\N', '', ' ', 'NULL') THEN NULL ELSE tconst END, ' ') AS tconst,
      trim(CASE WHEN averageRating IN ('\N', '', ' ', 'NULL') THEN NULL ELSE averageRating END, ' ') AS averageRating,
      trim(CASE WHEN numVotes IN ('\N', '', ' ', 'NULL') THEN NULL ELSE numVotes END, ' ') AS numVotes
    FROM title_ratings) n
),
silver_ratings AS (
  SELECT tconst, averageRating, numVotes, DATE '2027-01-09' AS ingestion_date FROM ratings_clean
  WHERE (averageRating IS NULL OR averageRating >= 0) AND (numVotes IS NULL OR numVotes >= 0)
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY
    (averageRating IS NOT NULL)::INT + (numVotes IS NOT NULL)::INT DESC,
    averageRating ASC NULLS LAST, numVotes ASC NULLS LAST) = 1
),
principals_clean AS (
  SELECT tconst,
         CASE WHEN regexp_full_match(ordering, '[+-]?[0-9]+') THEN TRY_CAST(ordering AS INTEGER) END AS ordering,
         nconst, category, job, characters
  FROM (SELECT
      trim(CASE WHEN tconst IN ('\N', '', ' ', 'NULL') THEN NULL ELSE tconst END, ' ') AS tconst,
      trim(CASE WHEN ordering IN ('\N', '', ' ', 'NULL') THEN NULL ELSE ordering END, ' ') AS ordering,
      trim(CASE WHEN nconst IN ('\N', '', ' ', 'NULL') THEN NULL ELSE nconst END, ' ') AS nconst,
      trim(CASE WHEN category IN ('\N', '', ' ', 'NULL') THEN NULL ELSE category END, ' ') AS category,
      trim(CASE WHEN job IN ('\N', '', ' ', 'NULL') THEN NULL ELSE job END, ' ') AS job,
      trim(CASE WHEN characters IN ('\N', '', ' ', 'NULL') THEN NULL ELSE characters END, ' ') AS characters
    FROM title_principals) n
),
silver_principals AS (
  SELECT tconst, ordering, nconst, category, job, characters, DATE '2027-01-09' AS ingestion_date
  FROM principals_clean
  WHERE ordering IS NULL OR ordering >= 0
  QUALIFY row_number() OVER (PARTITION BY tconst, ordering ORDER BY
    (nconst IS NOT NULL)::INT + (category IS NOT NULL)::INT + (job IS NOT NULL)::INT
    + (characters IS NOT NULL)::INT DESC,
    nconst ASC NULLS LAST, category ASC NULLS LAST, job ASC NULLS LAST, characters ASC NULLS LAST) = 1
),
silver_names AS (
  SELECT *, DATE '2027-01-09' AS ingestion_date FROM (SELECT
      trim(CASE WHEN nconst IN ('\N', '', ' ', 'NULL') THEN NULL ELSE nconst END, ' ') AS nconst,
      trim(CASE WHEN primaryName IN ('\N', '', ' ', 'NULL') THEN NULL ELSE primaryName END, ' ') AS primaryName,
      trim(CASE WHEN birthYear IN ('\N', '', ' ', 'NULL') THEN NULL ELSE birthYear END, ' ') AS birthYear,
      trim(CASE WHEN deathYear IN ('\N', '', ' ', 'NULL') THEN NULL ELSE deathYear END, ' ') AS deathYear,
      trim(CASE WHEN primaryProfession IN ('\N', '', ' ', 'NULL') THEN NULL ELSE primaryProfession END, ' ') AS primaryProfession,
      trim(CASE WHEN knownForTitles IN ('\N', '', ' ', 'NULL') THEN NULL ELSE knownForTitles END, ' ') AS knownForTitles
    FROM name_basics) n
  QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY
    (primaryName IS NOT NULL)::INT + (birthYear IS NOT NULL)::INT + (deathYear IS NOT NULL)::INT
    + (primaryProfession IS NOT NULL)::INT + (knownForTitles IS NOT NULL)::INT DESC,
    primaryName ASC NULLS LAST, birthYear ASC NULLS LAST, deathYear ASC NULLS LAST,
    primaryProfession ASC NULLS LAST, knownForTitles ASC NULLS LAST) = 1
),
silver_cast_crew AS (
  SELECT p.tconst AS movie_id, p.nconst AS person_id, n.primaryName AS person_name, p.category AS role,
         DATE '2027-01-09' AS ingestion_date
  FROM silver_principals p JOIN silver_names n ON p.nconst = n.nconst
  QUALIFY row_number() OVER (PARTITION BY p.tconst, p.nconst ORDER BY
    coalesce(p.category = 'director', false) DESC, p.category ASC NULLS LAST) = 1
),
popularity AS (
  SELECT m.tconst AS movie_id, m.primaryTitle AS title, m.startYear AS year,
         r.averageRating * log10(nullif(r.numVotes, 0)) AS popularity_score,
         r.numVotes, m.genres, DATE '2027-01-09' AS ingestion_date
  FROM silver_movies m JOIN silver_ratings r ON m.tconst = r.tconst
),
director_stats AS (
  SELECT c.person_id, c.person_name, avg(p.popularity_score) AS avg_popularity, count(*) AS movie_count,
         DATE '2027-01-09' AS ingestion_date
  FROM silver_cast_crew c JOIN popularity p ON c.movie_id = p.movie_id
  WHERE c.role = 'director'
  GROUP BY c.person_id, c.person_name
)
"""

SILVER_MOVIES_LENIENT_SQL = "WITH " + LENIENT_SILVER_CTES + "SELECT * FROM silver_movies"
SILVER_RATINGS_LENIENT_SQL = "WITH " + LENIENT_SILVER_CTES + "SELECT * FROM silver_ratings"
SILVER_PRINCIPALS_LENIENT_SQL = "WITH " + LENIENT_SILVER_CTES + "SELECT * FROM silver_principals"
SILVER_NAMES_LENIENT_SQL = "WITH " + LENIENT_SILVER_CTES + "SELECT * FROM silver_names"
SILVER_CAST_CREW_LENIENT_SQL = "WITH " + LENIENT_SILVER_CTES + "SELECT * FROM silver_cast_crew"
POPULARITY_LENIENT_SQL = "WITH " + LENIENT_SILVER_CTES + "SELECT * FROM popularity"
POPULARITY_MIN_VOTES_SQL = "WITH " + LENIENT_SILVER_CTES + "SELECT * FROM popularity WHERE numVotes >= 5000"

TOP_BY_GENRE_LENIENT_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT movie_id, title, year, popularity_score, numVotes, genres, ingestion_date, genre
FROM (SELECT p.*, g.genre FROM popularity p, unnest(p.genres) AS g(genre) WHERE p.numVotes >= 5000)
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY popularity_score DESC NULLS LAST, movie_id ASC) <= 10
"""

DIRECTOR_STATS_SQL = "WITH " + LENIENT_SILVER_CTES + "SELECT * FROM director_stats"

TOP_DIRECTORS_LENIENT_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT person_id, person_name, avg_popularity, movie_count, ingestion_date FROM director_stats
WHERE movie_count >= 3 ORDER BY avg_popularity DESC NULLS LAST, person_id ASC LIMIT 5
"""

TOP_DIRECTORS_MIN_VOTES_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT c.person_id, c.person_name, avg(p.popularity_score) AS avg_popularity, count(*) AS movie_count,
       DATE '2027-01-09' AS ingestion_date
FROM silver_cast_crew c JOIN popularity p ON c.movie_id = p.movie_id
WHERE c.role = 'director' AND p.numVotes >= 5000
GROUP BY c.person_id, c.person_name
HAVING count(*) >= 3
ORDER BY avg_popularity DESC NULLS LAST, person_id ASC LIMIT 5
"""

TOP_ACTORS_BY_POPULARITY_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT c.person_id, c.person_name, avg(p.popularity_score) AS avg_popularity, count(*) AS movie_count
FROM silver_cast_crew c JOIN popularity p ON c.movie_id = p.movie_id
WHERE c.role IN ('actor', 'actress')
GROUP BY c.person_id, c.person_name
HAVING count(*) >= 3
ORDER BY avg_popularity DESC NULLS LAST, person_id ASC LIMIT 10
"""

# CSV exports read back: arrays joined with ',', empty fields back as NULL.
POPULARITY_CSV_EXPORT_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT movie_id, nullif(title, '') AS title, year, popularity_score, numVotes,
       nullif(array_to_string(genres, ','), '') AS genres, ingestion_date
FROM popularity
"""

TOP_BY_GENRE_CSV_EXPORT_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT movie_id, nullif(title, '') AS title, year, popularity_score, numVotes,
       nullif(array_to_string(genres, ','), '') AS genres, ingestion_date, nullif(genre, '') AS genre
FROM (SELECT p.*, g.genre FROM popularity p, unnest(p.genres) AS g(genre) WHERE p.numVotes >= 5000)
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY popularity_score DESC NULLS LAST, movie_id ASC) <= 10
"""

TOP_DIRECTORS_CSV_EXPORT_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT person_id, nullif(person_name, '') AS person_name, avg_popularity, movie_count, ingestion_date
FROM director_stats WHERE movie_count >= 3 ORDER BY avg_popularity DESC NULLS LAST, person_id ASC LIMIT 5
"""
