-- Ratings of tab-separated lines: 32-bit user and item, finite decimal rating.
WITH f AS (SELECT line_id, string_split(line, chr(9)) AS p FROM rating_lines),
g AS (SELECT line_id, p[1] AS u, p[2] AS i, regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS r FROM f WHERE len(p) >= 3),
ratings AS (SELECT line_id, CAST(u AS INTEGER) AS "user", CAST(i AS INTEGER) AS item, CAST(r AS DOUBLE) AS rating FROM g
  WHERE regexp_matches(u, '^-?[0-9]+$') AND regexp_matches(i, '^-?[0-9]+$')
    AND TRY_CAST(u AS INTEGER) IS NOT NULL AND TRY_CAST(i AS INTEGER) IS NOT NULL
    AND regexp_matches(r, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(CAST(r AS DOUBLE)))
SELECT line_id, "user", item, rating FROM ratings
