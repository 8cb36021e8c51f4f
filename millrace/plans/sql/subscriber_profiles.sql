-- Subscribers' current cells, and the services and products booked under their service id.
WITH current AS (SELECT row_key, qualifier, decode(arg_max(value, written_at)) AS v FROM subscriber_cells WHERE family = 'cf' GROUP BY row_key, qualifier),
subscribers AS (SELECT k.row_key, max(v) FILTER (qualifier = 'SERV_ID') AS serv_id, max(v) FILTER (qualifier = 'CITY') AS city,
    max(v) FILTER (qualifier = 'PLAN') AS plan, max(v) FILTER (qualifier = 'OPEN_DATE') AS open_date
  FROM (SELECT DISTINCT row_key FROM subscriber_cells) k LEFT JOIN current USING (row_key) GROUP BY k.row_key),
booked AS (SELECT row_key, qualifier, decode(arg_max(value, written_at)) AS v FROM vas_cells WHERE family = 'cf' GROUP BY row_key, qualifier),
services AS (SELECT row_key, max(v) FILTER (qualifier = 'SERV_I') AS serv_id, max(v) FILTER (qualifier = 'PROD_CODE') AS product FROM booked GROUP BY row_key),
per_id AS (SELECT serv_id, count(*) AS services, count(DISTINCT product) AS products FROM services GROUP BY serv_id)
SELECT row_key, s.serv_id, city, plan, open_date, coalesce(services, 0) AS services, coalesce(products, 0) AS products
FROM subscribers s LEFT JOIN per_id USING (serv_id)
