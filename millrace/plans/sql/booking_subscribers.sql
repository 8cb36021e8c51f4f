-- For each booked service, the subscribers who held its service id at that moment.
WITH bookings AS (
  SELECT row_key AS booking, decode(arg_max(value, written_at)) AS serv_id, max(written_at) AS booked_at
  FROM vas_cells WHERE family = 'cf' AND qualifier = 'SERV_I' GROUP BY row_key
),
versions AS (
  SELECT row_key, decode(value) AS serv_id, written_at AS since, lead(written_at) OVER (PARTITION BY row_key ORDER BY written_at) AS until
  FROM (SELECT DISTINCT ON (row_key, written_at) * FROM subscriber_cells WHERE family = 'cf' AND qualifier = 'SERV_ID')
)
SELECT booking, b.serv_id, booked_at, count(row_key) AS holders,
       arg_min(row_key, (-epoch_us(since), row_key)) AS subscriber, max(since) AS held_since
FROM bookings b LEFT JOIN versions v ON v.serv_id = b.serv_id AND since <= booked_at AND (until IS NULL OR booked_at < until)
GROUP BY ALL
