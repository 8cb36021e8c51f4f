-- Total occurrences of every payload token over the whole message table.
WITH lines AS (SELECT  unnest(string_split(decode(payload), chr(10))) AS l FROM messages WHERE payload IS NOT NULL ),
words AS (SELECT  unnest(CASE WHEN l = '' THEN [''] WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(l, ' '), ' ') END) AS word FROM lines)
SELECT word, count(*) AS n FROM words GROUP BY word
