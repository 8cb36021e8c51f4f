-- Matching access-log lines and their bytes ('-' as 0) per HTTP status.
WITH m AS (
  SELECT regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"', 6) AS status, regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"', 7) AS b
  FROM weblog WHERE regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) "([^"]+)" "([^"]+)"')
)
SELECT CAST(status AS INTEGER) AS status, count(*) AS n,
       CAST(sum(CASE WHEN b <> '-' THEN CAST(b AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes
FROM m GROUP BY 1
