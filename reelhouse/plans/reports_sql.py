"""Expected-result SQL (DuckDB dialect) for the catalogue reports, over the raw
tables registered as views. Lenient reports use run date 2027-01-09 and
strict ones run timestamp 2027-01-10 00:00:00."""

from reelhouse.plans.lenient_sql import LENIENT_SILVER_CTES
from reelhouse.plans.strict_sql import STRICT_SILVER_CTES

GENRE_SUMMARY_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT g.genre, count(*) AS movies, count(r.averageRating) AS rated_movies, avg(r.averageRating) AS avg_rating,
       coalesce(sum(r.numVotes), 0)::BIGINT AS total_votes
FROM (SELECT DISTINCT m.tconst, t.genre FROM silver_movies m, unnest(m.genres) AS t(genre)) g
LEFT JOIN silver_ratings r ON g.tconst = r.tconst
GROUP BY g.genre
"""

YEAR_GENRE_POPULARITY_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT year, genre, count(*) AS movies,
       avg(popularity_score) AS avg_popularity, max(popularity_score) AS max_popularity
FROM (SELECT DISTINCT p.movie_id, p.year, p.popularity_score, t.genre FROM popularity p, unnest(p.genres) AS t(genre))
GROUP BY year, genre
"""

GENRE_PAIRS_SQL = "WITH " + LENIENT_SILVER_CTES + """,
mg AS (SELECT DISTINCT m.tconst, t.genre FROM silver_movies m, unnest(m.genres) AS t(genre) WHERE t.genre <> '')
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM mg a JOIN mg b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""

DIRECTOR_BEST_MOVIE_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT person_id, movie_id, title, popularity_score, scored_movies FROM (
  SELECT c.person_id, p.movie_id, p.title, p.popularity_score,
         count(*) OVER (PARTITION BY c.person_id) AS scored_movies,
         row_number() OVER (PARTITION BY c.person_id ORDER BY p.popularity_score DESC, p.movie_id) AS rn
  FROM silver_cast_crew c JOIN popularity p ON c.movie_id = p.movie_id
  WHERE c.role = 'director' AND p.popularity_score IS NOT NULL)
WHERE rn = 1
"""

DIRECTOR_GENRE_AFFINITY_SQL = "WITH " + LENIENT_SILVER_CTES + """,
dm AS (SELECT c.person_id, c.movie_id, m.genres FROM silver_cast_crew c JOIN silver_movies m ON c.movie_id = m.tconst
       WHERE c.role = 'director'),
gc AS (SELECT person_id, genre, count(DISTINCT movie_id) AS n
       FROM (SELECT dm.person_id, dm.movie_id, t.genre FROM dm, unnest(dm.genres) AS t(genre) WHERE t.genre <> '')
       GROUP BY person_id, genre),
best AS (SELECT * FROM gc QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY n DESC, genre) = 1)
SELECT b.person_id, b.genre AS top_genre, b.n AS genre_movies, d.movies
FROM best b JOIN (SELECT person_id, count(DISTINCT movie_id) AS movies FROM dm GROUP BY person_id) d
ON b.person_id = d.person_id
"""

PERSON_CAREER_SPAN_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT c.person_id, c.person_name, min(m.startYear) AS first_year, max(m.startYear) AS last_year,
       count(DISTINCT c.movie_id) AS movies
FROM silver_cast_crew c JOIN silver_movies m ON c.movie_id = m.tconst
GROUP BY c.person_id, c.person_name
"""

PERSON_CREDIT_COUNTS_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT nconst, category, count(*) AS credits, count(DISTINCT tconst) AS titles
FROM silver_principals GROUP BY nconst, category
"""

TITLE_CREDIT_SUMMARY_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT tconst, count(*) AS credits, count(DISTINCT nconst) AS people,
       count(DISTINCT CASE WHEN category = 'director' THEN nconst END) AS directors,
       max(ordering) AS max_ordering,
       CASE WHEN max(ordering) IS NULL THEN 0
            ELSE max(ordering) - count(DISTINCT CASE WHEN ordering >= 1 THEN ordering END) END AS missing_positions
FROM silver_principals GROUP BY tconst
"""

ACTOR_DIRECTOR_PAIRS_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT d.person_id AS director_id, a.person_id AS actor_id, count(DISTINCT d.movie_id) AS shared_titles
FROM silver_cast_crew d JOIN silver_cast_crew a ON d.movie_id = a.movie_id
WHERE d.role = 'director' AND a.role IN ('actor', 'actress') AND d.person_id <> a.person_id
GROUP BY d.person_id, a.person_id HAVING count(DISTINCT d.movie_id) >= 2
"""

KNOWNFOR_UNRESOLVED_SQL = "WITH " + LENIENT_SILVER_CTES + """,
tok AS (SELECT DISTINCT n.nconst, trim(t.tok, ' ') AS token
        FROM silver_names n, unnest(string_split(n.knownForTitles, ',')) AS t(tok)
        WHERE trim(t.tok, ' ') <> '')
SELECT nconst, count(*) AS listed,
       count(*) FILTER (WHERE token NOT IN (SELECT tconst FROM title_basics)) AS unresolved
FROM tok GROUP BY nconst
HAVING count(*) FILTER (WHERE token NOT IN (SELECT tconst FROM title_basics)) > 0
"""

PROFESSION_COUNTS_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT trim(t.tok, ' ') AS profession, count(DISTINCT n.nconst) AS people
FROM silver_names n, unnest(string_split(n.primaryProfession, ',')) AS t(tok)
WHERE trim(t.tok, ' ') <> ''
GROUP BY trim(t.tok, ' ')
"""

NAMESAKE_REPORT_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT primaryName AS person_name, count(DISTINCT nconst) AS people FROM silver_names
WHERE primaryName IS NOT NULL GROUP BY primaryName HAVING count(DISTINCT nconst) >= 2
"""

VOTE_BUCKET_COUNTS_SQL = "WITH " + LENIENT_SILVER_CTES + """
SELECT bucket, count(*) AS titles, avg(averageRating) AS avg_rating
FROM (SELECT *, CASE WHEN numVotes >= 1 THEN length(numVotes::VARCHAR) - 1 END::INTEGER AS bucket
      FROM silver_ratings)
GROUP BY bucket
"""

RUNTIME_BY_GENRE_SQL = "WITH " + STRICT_SILVER_CTES + """
SELECT genre, count(*) AS movies, avg(runtime_minutes) AS avg_runtime, min(runtime_minutes) AS min_runtime,
       max(runtime_minutes) AS max_runtime
FROM (SELECT DISTINCT m.movie_id, m.runtime_minutes, trim(t.tok, ' ') AS genre
      FROM silver_movies m, unnest(string_split(m.genres, ',')) AS t(tok))
WHERE genre <> ''
GROUP BY genre
"""

NULL_MARKER_AUDIT_SQL = "WITH " + STRICT_SILVER_CTES + ", " + LENIENT_SILVER_CTES.replace(
    "silver_movies AS", "lenient_movies AS").replace("FROM silver_movies", "FROM lenient_movies").replace(
    "silver_cast_crew AS", "lenient_cast_crew AS").replace("silver_ratings AS", "lenient_ratings AS").replace(
    "JOIN silver_ratings", "JOIN lenient_ratings").replace("FROM silver_cast_crew", "FROM lenient_cast_crew") + r"""
SELECT 'movies_strict.genres' AS audited_column, count(*) AS "values",
       count(*) FILTER (WHERE contains(genres, '\N')) AS marker_values,
       count(*) FILTER (WHERE genres IS NULL) AS null_values FROM silver_movies
UNION ALL
SELECT 'movies_lenient.genres', count(*), count(*) FILTER (WHERE contains(g, '\N')), count(*) FILTER (WHERE g IS NULL)
FROM (SELECT unnest(genres) AS g FROM lenient_movies)
UNION ALL
SELECT 'cast_crew_strict.person_name', count(*), count(*) FILTER (WHERE contains(person_name, '\N')),
       count(*) FILTER (WHERE person_name IS NULL) FROM silver_cast_crew
UNION ALL
SELECT 'names_lenient.primaryName', count(*), count(*) FILTER (WHERE contains(primaryName, '\N')),
       count(*) FILTER (WHERE primaryName IS NULL) FROM silver_names
"""

TITLE_TYPE_DECADE_COUNTS_SQL = r"""
SELECT title_type, decade, count(DISTINCT tconst) AS titles FROM (
  SELECT tconst,
         CASE WHEN trim(titleType, ' ') <> '\N' THEN trim(titleType, ' ') END AS title_type,
         CASE WHEN regexp_full_match(trim(startYear, ' '), '[0-9]+')
              THEN (TRY_CAST(trim(startYear, ' ') AS INTEGER) // 10) * 10 END AS decade
  FROM title_basics)
GROUP BY title_type, decade
"""

MULTI_ROLE_CREDITS_SQL = r"""
SELECT tconst, nconst, list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)) AS roles, count(*) AS credits
FROM (SELECT tconst, nconst,
        CASE WHEN trim(category, ' ') NOT IN ('\N', '') THEN trim(category, ' ') END AS role
      FROM title_principals)
GROUP BY tconst, nconst
HAVING count(DISTINCT role) >= 2
"""

ORPHAN_CREDIT_REPORT_SQL = """
SELECT nconst AS person_id, count(*) AS credits, count(DISTINCT tconst) AS titles
FROM title_principals p
WHERE nconst IS NOT NULL AND NOT EXISTS (SELECT 1 FROM name_basics n WHERE n.nconst = p.nconst)
GROUP BY nconst
"""

ORPHAN_RATING_REPORT_SQL = """
SELECT tconst, count(*) AS rating_rows FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst)
GROUP BY tconst
"""

APPROX_TOP_CREDITED_PEOPLE_SQL = """
SELECT nconst, count(*) AS approx_credits FROM title_principals WHERE nconst IS NOT NULL
GROUP BY nconst HAVING count(*) >= 0.005 * (SELECT count(*) FROM title_principals)
"""


def _key_check(table: str, keys: str, cols: str) -> str:
    return f"""
SELECT '{table}' AS table_name, sum(n)::BIGINT AS rows, count(*) AS distinct_keys,
       coalesce(sum(n) FILTER (WHERE null_key), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys,
       (sum(n) - sum(versions))::BIGINT AS exact_repeats,
       coalesce(sum(n) FILTER (WHERE null_key), 0) = 0 AND count(*) FILTER (WHERE n > 1) = 0 AS passes
FROM (SELECT {keys}, sum(n) AS n, count(*) AS versions, bool_or(null_key) AS null_key
      FROM (SELECT {cols}, count(*) AS n, bool_or({' OR '.join(k + ' IS NULL' for k in keys.split(', '))}) AS null_key
            FROM {table} GROUP BY ALL) GROUP BY {keys})
"""


RAW_KEY_CHECK_SQL = " UNION ALL ".join([
    _key_check("title_basics", "tconst", "tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, "
               "endYear, runtimeMinutes, genres"),
    _key_check("title_ratings", "tconst", "tconst, averageRating, numVotes"),
    _key_check("title_principals", "tconst, ordering", "tconst, ordering, nconst, category, job, characters"),
    _key_check("name_basics", "nconst", "nconst, primaryName, birthYear, deathYear, primaryProfession, "
               "knownForTitles"),
])


def _dup_keys(table: str, key1: str, key2: str | None) -> str:
    k2 = key2 or "NULL::VARCHAR"
    group = f"{key1}, {key2}" if key2 else key1
    return f"""
SELECT '{table}' AS table_name, {key1} AS key1, {k2} AS key2, count(*) AS copies,
       count(DISTINCT {table}) AS versions
FROM {table} GROUP BY {group} HAVING count(*) > 1
"""


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join([
    _dup_keys("title_basics", "tconst", None), _dup_keys("title_ratings", "tconst", None),
    _dup_keys("title_principals", "tconst", "ordering"), _dup_keys("name_basics", "nconst", None),
])


def _profile(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        parts.append(rf"""
SELECT '{table}' AS table_name, '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL) AS null_cells,
  count(*) FILTER (WHERE {c} = '\N') AS marker_cells,
  count(*) FILTER (WHERE regexp_full_match({c}, ' *')) AS blank_cells,
  count(*) FILTER (WHERE NOT regexp_full_match({c}, ' *') AND {c} <> '\N'
                   AND regexp_matches({c}, '^[ \t]|[ \t]$')) AS padded_cells,
  count(*) FILTER (WHERE regexp_matches({c}, '[^\x00-\x7F]')) AS non_ascii_cells,
  max(length({c}))::INTEGER AS max_length,
  count(DISTINCT {c}) AS distinct_values
FROM {table}""")
    return " UNION ALL ".join(parts)


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join([
    _profile("title_basics", ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                              "endYear", "runtimeMinutes", "genres"]),
    _profile("title_ratings", ["tconst", "averageRating", "numVotes"]),
    _profile("title_principals", ["tconst", "ordering", "nconst", "category", "job", "characters"]),
    _profile("name_basics", ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
                             "knownForTitles"]),
])
