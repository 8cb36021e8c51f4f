-- Pairs joined by a directed path of one or more links (set-semantics recursion).
WITH RECURSIVE f AS (SELECT string_split_regex(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS p FROM link_lines),
e AS (SELECT DISTINCT p[1] AS src, p[2] AS dst FROM f WHERE len(p) >= 2 AND p[1] <> ''),
tc(src, dst) AS (SELECT src, dst FROM e UNION SELECT tc.src, e.dst FROM tc JOIN e ON tc.dst = e.src)
SELECT src, dst FROM tc
