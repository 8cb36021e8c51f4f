-- Per service month: distinct current service ids, and how many of them are
-- current subscriber ids in rows of the previous month.
WITH l AS (SELECT DISTINCT substr(row_key, 1, 6) AS month, id FROM (
             SELECT row_key, decode(arg_max(value, written_at)) AS id FROM vas_cells
             WHERE family = 'cf' AND qualifier = 'SERV_I' GROUP BY row_key)
           WHERE regexp_matches(substr(row_key, 1, 6), '^[0-9]{6}$')),
     r AS (SELECT DISTINCT substr(row_key, 1, 6) AS month, id FROM (
             SELECT row_key, decode(arg_max(value, written_at)) AS id FROM subscriber_cells
             WHERE family = 'cf' AND qualifier = 'SERV_ID' GROUP BY row_key)
           WHERE regexp_matches(substr(row_key, 1, 6), '^[0-9]{6}$')),
     months AS (SELECT DISTINCT substr(row_key, 1, 6) AS month FROM vas_cells
                WHERE regexp_matches(substr(row_key, 1, 6), '^[0-9]{6}$')),
     prev AS (SELECT month, strftime(try_strptime(month || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m') AS pm FROM months)
SELECT p.month, count(l.id) AS ids, count(r.id) AS common
FROM prev p LEFT JOIN l ON l.month = p.month LEFT JOIN r ON r.month = p.pm AND r.id = l.id
GROUP BY p.month
