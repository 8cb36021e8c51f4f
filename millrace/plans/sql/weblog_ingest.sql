-- Each shipped log line once; redelivered lines repeat the whole row.
SELECT DISTINCT entry_id, received_at, server, line FROM weblog
