-- '(word,count)' lines of the token counts over doc_lines.
WITH toks AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM doc_lines
)
SELECT '(' || word || ',' || count(*) || ')' AS line FROM toks GROUP BY word
