-- Current April-2014 service ids that are also current March-2014 subscriber ids.
WITH l AS (SELECT decode(arg_max(value, written_at)) AS id FROM vas_cells
           WHERE family = 'cf' AND qualifier = 'SERV_I' AND starts_with(row_key, '201404') GROUP BY row_key),
     r AS (SELECT decode(arg_max(value, written_at)) AS id FROM subscriber_cells
           WHERE family = 'cf' AND qualifier = 'SERV_ID' AND starts_with(row_key, '201403') GROUP BY row_key)
SELECT DISTINCT id FROM l WHERE id IN (SELECT id FROM r)
