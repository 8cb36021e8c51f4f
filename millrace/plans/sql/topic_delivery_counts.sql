-- Rows delivered per topic, distinct (part_no, msg_offset) messages, and redelivered copies.
SELECT topic, count(*) AS deliveries, count(DISTINCT (part_no, msg_offset)) AS messages,
       count(*) - count(DISTINCT (part_no, msg_offset)) AS copies
FROM messages GROUP BY topic
