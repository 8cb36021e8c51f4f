-- One row per token position of every doc_lines line.
WITH t AS (
  SELECT line_id, CASE WHEN value = '' THEN ['']
                       WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM doc_lines
)
SELECT line_id, CAST(unnest(range(0, len(toks))) AS INTEGER) AS pos, unnest(toks) AS word
FROM t WHERE len(toks) > 0
