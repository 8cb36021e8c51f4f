-- One tagged row per year of age of every text person.
WITH f AS (SELECT rec_id, string_split(line, ',') AS parts FROM person_lines),
g AS (SELECT rec_id, parts[1] AS name,
             regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a
      FROM f WHERE len(parts) >= 2),
people AS (SELECT rec_id, name, TRY_CAST(a AS INTEGER) AS age FROM g
           WHERE regexp_matches(a, '^[+-]?[0-9]+$') AND TRY_CAST(a AS INTEGER) IS NOT NULL)
SELECT rec_id, CAST(unnest(range(0, age)) AS INTEGER) AS i, 'tag' || age || ':' || unnest(range(0, age)) AS tag FROM people WHERE age > 0
