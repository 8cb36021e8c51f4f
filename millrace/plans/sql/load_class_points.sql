-- Class points of 'label,x1 x2 x3' lines.
WITH points AS (
  SELECT point_id, TRY_CAST(split_part(line, ',', 1) AS DOUBLE) AS label,
         list_transform(string_split(split_part(line, ',', 2), ' '), lambda x: TRY_CAST(x AS DOUBLE)) AS features
  FROM class_lines WHERE regexp_matches(line, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?,[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? [+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? [+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
ok AS (SELECT * FROM points WHERE isfinite(label) AND list_bool_and(list_transform(features, lambda x: isfinite(x))))
SELECT point_id, label, features FROM ok
