-- Lines containing 'a' and lines containing 'b' (literal, case-sensitive).
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(value, 'a')) AS n FROM doc_lines
UNION ALL
SELECT 'b' AS needle, count(*) FILTER (WHERE contains(value, 'b')) AS n FROM doc_lines
