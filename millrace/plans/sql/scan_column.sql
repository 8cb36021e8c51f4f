-- Current cf:SERV_ID text of every subscriber row holding it.
SELECT row_key, decode(arg_max(value, written_at)) AS value
FROM subscriber_cells WHERE family = 'cf' AND qualifier = 'SERV_ID' GROUP BY row_key
