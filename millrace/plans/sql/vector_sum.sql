-- Sum of each regression feature over the loaded points (positions 0..7), and pos -1
-- holding the sum of the labels.
WITH points AS (
  SELECT point_id, TRY_CAST(split_part(line, ',', 1) AS DOUBLE) AS label,
         list_transform(string_split(split_part(line, ',', 2), ' '), lambda x: TRY_CAST(x AS DOUBLE)) AS features
  FROM reg_lines WHERE regexp_matches(line, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?,[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?( [+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?){7}$')),
ok AS (SELECT label, features FROM points WHERE isfinite(label) AND list_bool_and(list_transform(features, lambda x: isfinite(x)))),
e AS (SELECT CAST(unnest(range(0, len(features))) AS INTEGER) AS pos, unnest(features) AS v FROM ok
      UNION ALL SELECT -1 AS pos, label AS v FROM ok)
SELECT pos, sum(v) AS total FROM e GROUP BY pos
