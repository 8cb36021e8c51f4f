-- Token counts per one-second arrival interval (aligned to the epoch), all topics.
WITH lines AS (SELECT make_timestamp((epoch_us(arrived_at) // 1000000) * 1000000) AS batch_start, unnest(string_split(decode(payload), chr(10))) AS l FROM messages WHERE payload IS NOT NULL ),
words AS (SELECT batch_start, unnest(CASE WHEN l = '' THEN [''] WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(l, ' '), ' ') END) AS word FROM lines)
SELECT batch_start, word, count(*) AS n FROM words GROUP BY batch_start, word
