-- One row per (topic, part_no, msg_offset); redelivered copies repeat the whole row.
SELECT DISTINCT topic, part_no, msg_offset, msg_id, decode(msg_key) AS msg_key, decode(payload) AS text, sent_at, arrived_at
FROM messages
