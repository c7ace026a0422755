"""Expected-result SQL (DuckDB dialect) for the dump-line jobs over ``dump_lines``."""

from reelhouse.schemas import DATASET_TABLES, RAW_COLUMNS, STRICT_WIDTHS

_HEADER_CASE = "CASE dataset " + " ".join(
    f"WHEN '{ds}' THEN concat_ws(chr(9), {', '.join(repr(c) for c in RAW_COLUMNS[t])})"
    for ds, t in DATASET_TABLES.items()) + " END"
_NCOLS_CASE = "CASE dataset " + " ".join(
    f"WHEN '{ds}' THEN {len(RAW_COLUMNS[t])}" for ds, t in DATASET_TABLES.items()) + " END"

# Classified lines with the re-delivery flag, as a CTE named ``parsed``.
PARSED_LINES_CTE = rf"""
stripped AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text,
         {_HEADER_CASE} AS header, {_NCOLS_CASE} AS ncols
  FROM dump_lines
),
parsed AS (
  SELECT *,
    CASE WHEN text = '' THEN 0 ELSE len(parts) END::INTEGER AS field_count,
    CASE WHEN kind IN ('ok', 'short', 'long')
         THEN list_transform(parts, lambda x: CASE WHEN x = '' THEN '\N' ELSE x END) END AS fields,
    row_number() OVER (PARTITION BY file_name, dump_date, line_no ORDER BY landed_at, line_id) > 1 AS repeat
  FROM (SELECT *, string_split(text, chr(9)) AS parts,
          CASE WHEN text = header THEN 'header' WHEN text = '' THEN 'empty'
               WHEN len(string_split(text, chr(9))) = ncols THEN 'ok'
               WHEN len(string_split(text, chr(9))) < ncols THEN 'short' ELSE 'long' END AS kind
        FROM stripped)
)
"""


def line_columns(table: str) -> str:
    """The fields of a parsed line as columns of a raw table, line feeds as spaces."""
    return ", ".join(f"replace(fields[{i + 1}], chr(10), ' ') AS {c}" for i, c in enumerate(RAW_COLUMNS[table]))


def within_widths(table: str) -> str:
    """Condition for rows whose values fit the declared widths of a raw table."""
    return " AND ".join(f"length({c}) <= {STRICT_WIDTHS[c]}" for c in RAW_COLUMNS[table] if c in STRICT_WIDTHS)


DUMP_LINES_PARSE_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT line_id, dataset, file_name, dump_date, line_no, kind, field_count, fields, repeat FROM parsed
"""

DUMP_LINES_QUARANTINE_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT line_id, file_name, dump_date, line_no,
       CASE WHEN kind = 'header' THEN 'header_repeat' ELSE kind END AS reason, line
FROM parsed
WHERE NOT repeat AND (kind IN ('short', 'long', 'empty') OR (kind = 'header' AND line_no > 1))
"""

DUMP_FILE_RECONCILE_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, dump_date, delivered, distinct_lines, delivered - distinct_lines AS redelivered, max_line_no,
       missing_lines, has_header, last_landed_at, has_header AND missing_lines = 0 AS complete
FROM (SELECT file_name, dump_date, count(*) AS delivered, count(DISTINCT line_no) AS distinct_lines,
        max(line_no) AS max_line_no,
        greatest(max(line_no) - count(DISTINCT line_no) FILTER (WHERE line_no >= 1), 0) AS missing_lines,
        coalesce(bool_or(line_no = 1 AND text = header), false) AS has_header,
        max(landed_at) AS last_landed_at
      FROM parsed GROUP BY file_name, dump_date)
"""

RATING_DAY_OVER_DAY_SQL = "WITH " + PARSED_LINES_CTE + """,
best AS (
  SELECT fields[1] AS tconst, dump_date, fields[2] AS rating, fields[3] AS votes
  FROM parsed WHERE NOT repeat AND dataset = 'title.ratings' AND kind = 'ok'
  QUALIFY row_number() OVER (PARTITION BY fields[1], dump_date ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT b.tconst, b.dump_date, p.rating AS prev_rating, b.rating, p.votes AS prev_votes, b.votes
FROM best b JOIN best p ON b.tconst = p.tconst AND p.dump_date + 1 = b.dump_date
WHERE b.rating <> p.rating OR b.votes <> p.votes
"""

_RAW_DAYS = ", ".join(
    f"{t} AS (SELECT * FROM (SELECT dump_date, {line_columns(t)} FROM parsed WHERE NOT repeat AND kind = 'ok' AND dataset = '{ds}') "
    f"WHERE {within_widths(t)})" for ds, t in DATASET_TABLES.items())
_WHOLE = "CASE WHEN regexp_full_match(trim({0}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({0}, ' ') AS INTEGER) END"

DAILY_REJECT_MONITOR_SQL = "WITH " + PARSED_LINES_CTE + ", " + _RAW_DAYS + rf""",
movies AS (SELECT *, {_WHOLE.format('startYear')} AS y, {_WHOLE.format('runtimeMinutes')} AS rt FROM title_basics WHERE titleType = 'movie'),
ratings AS (SELECT *, {_WHOLE.format('numVotes')} AS votes,
    CASE WHEN regexp_full_match(trim(averageRating, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(averageRating, ' ') AS DOUBLE) END AS rating FROM title_ratings),
rejects AS (
  SELECT dump_date, 'Duplicate movie_id detected' AS error_desc, tconst AS key FROM movies GROUP BY dump_date, tconst HAVING count(*) > 1
  UNION ALL
  SELECT dump_date, 'Invalid year or runtime (including 0 or negative), or title length', tconst FROM movies
  WHERE coalesce(y IS NULL OR y < 2000 OR rt <= 0 OR length(rtrim(primaryTitle, ' ')) NOT BETWEEN 1 AND 1000, false)
  UNION ALL
  SELECT dump_date, 'Invalid average_rating or num_votes', tconst FROM ratings
  WHERE coalesce(rating IS NULL OR rating NOT BETWEEN 0 AND 10 OR votes < 0, false)
  UNION ALL
  SELECT dump_date, 'Unmatched nconst in name_basics', nconst FROM title_principals ANTI JOIN name_basics USING (dump_date, nconst)
),
days AS (SELECT dump_date, lag(dump_date) OVER (ORDER BY dump_date) AS previous FROM (SELECT DISTINCT dump_date FROM dump_lines)),
keys AS (SELECT dump_date, error_desc, key, count(*) AS n FROM rejects GROUP BY ALL),
total AS (SELECT dump_date, error_desc, sum(n) AS n FROM keys GROUP BY ALL),
added AS (SELECT k.dump_date, k.error_desc, count(*) AS n FROM keys k JOIN days d ON d.dump_date = k.dump_date
  LEFT JOIN keys p ON p.dump_date = d.previous AND p.error_desc = k.error_desc AND p.key = k.key WHERE p.key IS NULL GROUP BY ALL),
gone AS (SELECT d.dump_date, p.error_desc, count(*) AS n FROM days d JOIN keys p ON p.dump_date = d.previous
  LEFT JOIN keys k ON k.dump_date = d.dump_date AND k.error_desc = p.error_desc AND k.key = p.key WHERE k.key IS NULL GROUP BY ALL)
SELECT dump_date, error_desc, coalesce(t.n, 0)::BIGINT AS rejects, coalesce(a.n, 0)::BIGINT AS new_keys, coalesce(g.n, 0)::BIGINT AS resolved_keys,
  coalesce(a.n, 0) > 0 AS alert
FROM days CROSS JOIN (SELECT unnest(['Duplicate movie_id detected', 'Invalid year or runtime (including 0 or negative), or title length',
    'Invalid average_rating or num_votes', 'Unmatched nconst in name_basics']) AS error_desc)
LEFT JOIN total t USING (dump_date, error_desc) LEFT JOIN added a USING (dump_date, error_desc) LEFT JOIN gone g USING (dump_date, error_desc)
"""
