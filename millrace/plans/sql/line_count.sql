-- Lines and tokens per file, plus a total row with a null file name.
WITH t AS (
  SELECT file_name, len(CASE WHEN value = '' THEN ['']
                             WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(value, ' '), ' ') END) AS words
  FROM doc_lines
)
SELECT file_name, count(*) AS lines, CAST(sum(words) AS BIGINT) AS words FROM t GROUP BY ROLLUP (file_name)
