-- Requests, bytes and clients per UTC hour of request time, each shipped line once.
WITH parsed AS (
WITH m AS (
  SELECT entry_id, received_at,
         regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"', ['client','ident','usr','t','request','status','b','referrer','agent']) AS g
  FROM weblog WHERE regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"')
)
SELECT entry_id, received_at, g.client AS client, g.ident AS ident, g.usr AS "user",
       try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS logged_at, g.request AS request,
       CAST(g.status AS INTEGER) AS status, CASE WHEN g.b <> '-' THEN TRY_CAST(g.b AS BIGINT) END AS bytes,
       g.referrer AS referrer, g.agent AS agent
FROM m
),
once AS (SELECT DISTINCT ON (entry_id) * FROM parsed WHERE logged_at IS NOT NULL)
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS n, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes, count(DISTINCT client) AS clients
FROM once GROUP BY 1
