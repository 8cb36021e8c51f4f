-- Ids current on both sides, with the number of row keys holding each.
WITH l AS (SELECT decode(arg_max(value, written_at)) AS id FROM vas_cells
           WHERE family = 'cf' AND qualifier = 'SERV_I' GROUP BY row_key),
     r AS (SELECT decode(arg_max(value, written_at)) AS id FROM subscriber_cells
           WHERE family = 'cf' AND qualifier = 'SERV_ID' GROUP BY row_key)
SELECT l.id, l.vas_rows, r.subscriber_rows
FROM (SELECT id, count(*) AS vas_rows FROM l GROUP BY id) l
JOIN (SELECT id, count(*) AS subscriber_rows FROM r GROUP BY id) r ON l.id = r.id
