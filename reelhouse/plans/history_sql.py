"""Expected-result SQL (DuckDB dialect) for the jobs over all dump days of ``dump_lines``.

Both take the dump days one by one, as a reader of the definitions would.
"""

from reelhouse.plans.dumps_sql import PARSED_LINES_CTE

_OK_LINES = PARSED_LINES_CTE + """,
ok AS (SELECT *, fields[1] AS tconst FROM parsed WHERE NOT repeat AND kind = 'ok'),
days AS (SELECT DISTINCT dump_date AS day FROM dump_lines)
"""

TITLE_HISTORY_SQL = "WITH " + _OK_LINES + """,
title_days AS (SELECT DISTINCT tconst, dump_date AS day FROM ok WHERE dataset IN ('title.basics', 'title.ratings')),
titles AS (SELECT d.tconst, d.day, o.fields FROM title_days d JOIN ok o ON o.tconst = d.tconst AND o.dump_date <= d.day
  WHERE o.dataset = 'title.basics'
  QUALIFY row_number() OVER (PARTITION BY d.tconst, d.day ORDER BY o.dump_date DESC, o.file_name DESC, o.line_no DESC) = 1),
ratings AS (SELECT d.tconst, d.day, o.fields FROM title_days d JOIN ok o ON o.tconst = d.tconst AND o.dump_date <= d.day
  WHERE o.dataset = 'title.ratings'
  QUALIFY row_number() OVER (PARTITION BY d.tconst, d.day ORDER BY o.dump_date DESC, o.file_name DESC, o.line_no DESC) = 1),
states AS (SELECT d.tconst, d.day, [t.fields[2], t.fields[3], t.fields[6], t.fields[8], t.fields[9], r.fields[2], r.fields[3]] AS state
  FROM title_days d LEFT JOIN titles t ON t.tconst = d.tconst AND t.day = d.day LEFT JOIN ratings r ON r.tconst = d.tconst AND r.day = d.day),
begun AS (SELECT * FROM (SELECT *, lag(state) OVER (PARTITION BY tconst ORDER BY day) AS before FROM states)
  WHERE before IS NULL OR before IS DISTINCT FROM state)
SELECT tconst, day AS valid_from, lead(day) OVER (PARTITION BY tconst ORDER BY day) - 1 AS valid_to, state[1] AS titleType,
  state[2] AS primaryTitle, state[3] AS startYear, state[4] AS runtimeMinutes, state[5] AS genres, state[6] AS averageRating, state[7] AS numVotes
FROM begun
"""

GENRE_CHART_MOVES_SQL = "WITH " + _OK_LINES + r""",
titles AS (SELECT d.day, o.tconst, o.fields[2] AS type, o.fields[9] AS genres,
    CASE WHEN regexp_full_match(trim(o.fields[6], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(o.fields[6], ' ') AS INTEGER) END AS year
  FROM days d JOIN ok o ON o.dump_date <= d.day WHERE o.dataset = 'title.basics'
  QUALIFY row_number() OVER (PARTITION BY d.day, o.tconst ORDER BY o.dump_date DESC, o.file_name DESC, o.line_no DESC) = 1),
rated AS (SELECT tconst, dump_date, file_name, line_no,
    CASE WHEN regexp_full_match(trim(fields[2], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(fields[2], ' ') AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(trim(fields[3], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[3], ' ') AS INTEGER) END AS votes
  FROM ok WHERE dataset = 'title.ratings'),
ratings AS (SELECT d.day, r.* FROM days d JOIN rated r ON r.dump_date <= d.day WHERE rating BETWEEN 0 AND 10 AND votes >= 0
  QUALIFY row_number() OVER (PARTITION BY d.day, r.tconst ORDER BY r.dump_date DESC, r.file_name DESC, r.line_no DESC) = 1),
listed AS (SELECT DISTINCT day, trim(g.token, ' ') AS genre, tconst, rating * log10(nullif(votes, 0)) AS score
  FROM titles JOIN ratings USING (day, tconst), unnest(string_split(genres, ',')) AS g(token)
  WHERE type = 'movie' AND year >= 2000 AND votes >= 5000),
charts AS (SELECT day, genre, tconst, row_number() OVER (PARTITION BY day, genre ORDER BY score DESC NULLS LAST, tconst)::INTEGER AS place
  FROM listed WHERE genre NOT IN ('', '\N') QUALIFY place <= 10),
next_days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next FROM days),
before AS (SELECT n.next AS day, c.genre, c.tconst, c.place FROM charts c JOIN next_days n USING (day) WHERE n.next IS NOT NULL)
SELECT coalesce(c.day, b.day) AS dump_date, coalesce(c.genre, b.genre) AS genre, coalesce(c.tconst, b.tconst) AS movie_id,
  c.place AS rank, b.place AS previous_rank,
  CASE WHEN b.place IS NULL THEN 'new' WHEN c.place IS NULL THEN 'left' WHEN c.place < b.place THEN 'up'
       WHEN c.place > b.place THEN 'down' ELSE 'same' END AS move
FROM charts c FULL OUTER JOIN before b ON c.day = b.day AND c.genre = b.genre AND c.tconst = b.tconst
"""
