-- Occurrences of every token over all doc_lines; tokens are cut at single spaces
-- after trailing spaces are dropped; an empty line is one empty token.
WITH toks AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM doc_lines
)
SELECT word, count(*) AS n FROM toks GROUP BY word
