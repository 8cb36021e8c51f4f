-- The ten words of each file that it uses most and fewest other files use.
WITH toks AS (
  SELECT file_name, unnest(CASE WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM doc_lines
),
counts AS (SELECT file_name, word, count(*) AS n FROM toks WHERE word <> '' GROUP BY file_name, word),
files AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
scored AS (SELECT file_name, word, n, files,
    round(n * ln(((SELECT count(DISTINCT file_name) FROM counts) + 1.0::DOUBLE) / (files + 1)), 9) AS score FROM counts JOIN files USING (word)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS place FROM scored)
SELECT file_name, place, word, n, files, score FROM ranked WHERE place <= 10
