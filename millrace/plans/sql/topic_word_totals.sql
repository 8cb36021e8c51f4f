-- Token counts per topic over the whole message table.
WITH lines AS (SELECT topic, unnest(string_split(decode(payload), chr(10))) AS l FROM messages WHERE payload IS NOT NULL ),
words AS (SELECT topic, unnest(CASE WHEN l = '' THEN [''] WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(l, ' '), ' ') END) AS word FROM lines)
SELECT topic, word, count(*) AS n FROM words GROUP BY topic, word
