-- Ranks after ten rounds: start at 1.0 on pages with outgoing links; each round
-- rank / out-degree flows along every distinct link, new rank = 0.15 + 0.85 * received,
-- pages receiving nothing drop out.
WITH f AS (SELECT string_split_regex(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS p FROM link_lines),
e AS (SELECT DISTINCT p[1] AS src, p[2] AS dst FROM f WHERE len(p) >= 2 AND p[1] <> ''),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src),
r0 AS (SELECT src AS node, CAST(1.0 AS DOUBLE) AS rank FROM deg),
r1 AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank FROM e JOIN deg ON e.src = deg.src JOIN r0 r ON r.node = e.src GROUP BY e.dst),
r2 AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank FROM e JOIN deg ON e.src = deg.src JOIN r1 r ON r.node = e.src GROUP BY e.dst),
r3 AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank FROM e JOIN deg ON e.src = deg.src JOIN r2 r ON r.node = e.src GROUP BY e.dst),
r4 AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank FROM e JOIN deg ON e.src = deg.src JOIN r3 r ON r.node = e.src GROUP BY e.dst),
r5 AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank FROM e JOIN deg ON e.src = deg.src JOIN r4 r ON r.node = e.src GROUP BY e.dst),
r6 AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank FROM e JOIN deg ON e.src = deg.src JOIN r5 r ON r.node = e.src GROUP BY e.dst),
r7 AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank FROM e JOIN deg ON e.src = deg.src JOIN r6 r ON r.node = e.src GROUP BY e.dst),
r8 AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank FROM e JOIN deg ON e.src = deg.src JOIN r7 r ON r.node = e.src GROUP BY e.dst),
r9 AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank FROM e JOIN deg ON e.src = deg.src JOIN r8 r ON r.node = e.src GROUP BY e.dst),
r10 AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank FROM e JOIN deg ON e.src = deg.src JOIN r9 r ON r.node = e.src GROUP BY e.dst)
SELECT node, rank FROM r10
