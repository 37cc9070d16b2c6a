"""Reference SQL (DuckDB dialect) for the delivered-line jobs and generator quotas.

The line rules are restated with regular expressions: one trailing carriage
return dropped, comma-separated fields, the last one the label; coordinates
are plain or exponent numbers with optional spaces, or the non-finite words.
"""

# Every landing row with its fields, verdict and, when valid, its point.
PARSED_LINES_CTE = r"""
split_lines AS (
  SELECT l.*, s.dim,
    string_split(CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END, ',') AS fields
  FROM point_lines l LEFT JOIN point_sets s ON l.set_id = s.set_id
),
judged AS (
  SELECT *, len(fields)::INT AS n_fields, fields[1:len(fields) - 1] AS coords, fields[len(fields)] AS label
  FROM split_lines
),
parsed AS (
  SELECT *,
    CASE WHEN dim IS NULL THEN 'unknown_set'
         WHEN len(coords) <> dim THEN 'wrong_dimension'
         WHEN list_bool_or(list_transform(coords, lambda c:
                NOT regexp_matches(c, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
                AND NOT regexp_matches(c, '^ *[+-]?(nan|inf|infinity) *$', 'i'))) THEN 'non_numeric'
         WHEN list_bool_or(list_transform(coords, lambda c:
                regexp_matches(c, '^ *[+-]?(nan|inf|infinity) *$', 'i')
                OR NOT coalesce(isfinite(TRY_CAST(trim(c) AS DOUBLE)), false))) THEN 'non_finite'
         ELSE 'valid' END AS reason
  FROM judged
),
counted AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY arrived_at, line, set_id) = 1
)"""

PARSE_POINT_LINES_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT set_id, file_name, line_no, arrived_at, reason = 'valid' AS valid,
  CASE WHEN reason = 'valid' THEN list_transform(coords, lambda c: CAST(trim(c) AS DOUBLE)) END AS features,
  CASE WHEN reason = 'valid' THEN label END AS grp
FROM parsed"""
)

VALIDATE_POINT_LINES_SQL = "WITH" + PARSED_LINES_CTE + "\nSELECT file_name, line_no, set_id, reason, n_fields FROM counted"

LINE_GROUP_COUNTS_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT set_id, count(*) AS n, count(*) FILTER (WHERE label = 'A') AS n_a, count(*) FILTER (WHERE label = 'B') AS n_b
FROM counted WHERE reason = 'valid' GROUP BY set_id"""
)

INGEST_POINT_LINES_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """
SELECT set_id, file_name, line_no, list_transform(coords, lambda c: CAST(trim(c) AS DOUBLE)) AS features, label AS grp
FROM counted WHERE reason = 'valid'"""
)

LANDING_FILE_REPORT_SQL = (
    "WITH"
    + PARSED_LINES_CTE
    + """,
per_file AS (
  SELECT file_name, min(set_id) AS set_id, count(DISTINCT arrived_at) AS deliveries,
         min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at, count(DISTINCT line_no) AS lines
  FROM point_lines GROUP BY file_name
),
bad AS (SELECT file_name, count(*) FILTER (WHERE reason <> 'valid') AS invalid_lines FROM counted GROUP BY file_name)
SELECT p.file_name, p.set_id, p.deliveries, p.first_arrived_at, p.last_arrived_at, p.lines,
       coalesce(b.invalid_lines, 0) AS invalid_lines
FROM per_file p LEFT JOIN bad b USING (file_name)"""
)

# Generator requests with defaults filled in, their quotas and status.
QUOTAS_CTE = """
filled AS (
  SELECT spec_id, n, k, coalesce(dim, 2) AS dim, coalesce(a_group_ratio, 0.9) AS agr,
         coalesce(a_centroid_ratio, 0.5) AS acr, coalesce(std_dev, 0.1) AS sd
  FROM mixture_specs
),
q AS (
  SELECT *, trunc(n * agr)::BIGINT AS n_a, n - trunc(n * agr)::BIGINT AS n_b,
         trunc(k * acr)::INT AS c_a, k - trunc(k * acr)::INT AS c_b
  FROM filled
),
judged AS (
  SELECT *, CASE WHEN n < 0 OR k < 1 OR dim < 1 OR sd < 0 THEN 'invalid'
                 WHEN n_a > 0 AND c_a = 0 THEN 'no_centre_for_a'
                 WHEN n_b > 0 AND c_b = 0 THEN 'no_centre_for_b'
                 ELSE 'ok' END AS status
  FROM q
)"""

MIXTURE_QUOTAS_SQL = "WITH" + QUOTAS_CTE + "\nSELECT spec_id, n_a, n_b, c_a, c_b, status FROM judged"

MIXTURE_CENTRE_QUOTAS_SQL = (
    "WITH"
    + QUOTAS_CTE
    + """
SELECT spec_id, centre::INT AS centre, CASE WHEN centre < c_a THEN 'A' ELSE 'B' END AS grp,
  CASE WHEN centre < c_a THEN n_a // c_a + CASE WHEN centre < n_a % c_a THEN 1 ELSE 0 END
       ELSE n_b // c_b + CASE WHEN centre - c_a < n_b % c_b THEN 1 ELSE 0 END END AS n_points
FROM judged, range(0, k) AS r(centre)
WHERE status = 'ok'"""
)
