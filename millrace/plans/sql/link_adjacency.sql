-- Distinct sorted targets and out-degree of every page with outgoing links.
WITH f AS (SELECT string_split_regex(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS p FROM link_lines),
e AS (SELECT DISTINCT p[1] AS src, p[2] AS dst FROM f WHERE len(p) >= 2 AND p[1] <> '')
SELECT src, list_sort(list(dst)) AS neighbors, CAST(count(*) AS INTEGER) AS out_degree FROM e GROUP BY src
