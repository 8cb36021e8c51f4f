-- Lines and bytes per (client, user, request) of matching access-log lines;
-- anonymous (user '-') and non-matching lines share the null key.
WITH m AS (
  SELECT regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"') AS ok,
         regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"', 1) AS client,
         regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"', 3) AS usr,
         regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"', 5) AS request,
         regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"', 7) AS b
  FROM weblog
)
SELECT CASE WHEN ok AND usr <> '-' THEN client END AS client,
       CASE WHEN ok AND usr <> '-' THEN usr END AS "user",
       CASE WHEN ok AND usr <> '-' THEN request END AS request,
       count(*) AS n,
       CAST(sum(CASE WHEN ok AND b <> '-' THEN CAST(b AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes
FROM m GROUP BY 1, 2, 3
