-- Subscriber rows holding at least one version of cf:SERV_ID.
SELECT count(DISTINCT row_key) AS n FROM subscriber_cells WHERE family = 'cf' AND qualifier = 'SERV_ID'
