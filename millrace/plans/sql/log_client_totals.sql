-- Per matched client: lines, bytes ('-' as 0), anonymous lines, distinct named users.
WITH m AS (
  SELECT regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"', 1) AS client,
         regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"', 3) AS usr,
         regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"', 7) AS b
  FROM weblog WHERE regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"')
)
SELECT client, count(*) AS n,
       CAST(sum(CASE WHEN b <> '-' THEN CAST(b AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE usr = '-') AS anonymous,
       count(DISTINCT usr) FILTER (WHERE usr <> '-') AS users
FROM m GROUP BY client
