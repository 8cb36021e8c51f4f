-- Summed squared distance of class points to their nearest per-label mean centre.
WITH points AS (
  SELECT point_id, TRY_CAST(split_part(line, ',', 1) AS DOUBLE) AS label,
         list_transform(string_split(split_part(line, ',', 2), ' '), lambda x: TRY_CAST(x AS DOUBLE)) AS features
  FROM class_lines WHERE regexp_matches(line, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?,[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? [+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? [+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
ok AS (SELECT * FROM points WHERE isfinite(label) AND list_bool_and(list_transform(features, lambda x: isfinite(x)))),
c AS (SELECT label, avg(features[1]) AS c1, avg(features[2]) AS c2, avg(features[3]) AS c3 FROM ok GROUP BY label),
d AS (SELECT ok.point_id, c.label, (ok.features[1] - c.c1) ^ 2 + (ok.features[2] - c.c2) ^ 2 + (ok.features[3] - c.c3) ^ 2 AS d2 FROM ok, c)
SELECT sum(m) AS wssse, count(*) AS n, CAST((SELECT count(*) FROM c) AS INTEGER) AS k FROM (SELECT point_id, min(d2) AS m FROM d GROUP BY point_id)
