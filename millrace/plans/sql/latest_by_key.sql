-- The newest message of every key, unless it is a deletion.
SELECT topic, decode(msg_key) AS msg_key, decode(payload) AS text, sent_at, msg_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, msg_key ORDER BY sent_at DESC, part_no DESC, msg_offset DESC) AS place
  FROM messages WHERE msg_key IS NOT NULL
)
WHERE place = 1 AND payload IS NOT NULL
