-- Number of loaded text people and the 64-bit sum of their ages.
WITH f AS (SELECT rec_id, string_split(line, ',') AS parts FROM person_lines),
g AS (SELECT rec_id, parts[1] AS name,
             regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a
      FROM f WHERE len(parts) >= 2),
people AS (SELECT rec_id, name, TRY_CAST(a AS INTEGER) AS age FROM g
           WHERE regexp_matches(a, '^[+-]?[0-9]+$') AND TRY_CAST(a AS INTEGER) IS NOT NULL)
SELECT count(*) AS people, CAST(sum(CAST(age AS BIGINT)) AS BIGINT) AS total FROM people
