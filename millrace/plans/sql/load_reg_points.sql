-- Regression points of 'y,x1 ... x8' lines with a finite label.
WITH points AS (
  SELECT point_id, TRY_CAST(split_part(line, ',', 1) AS DOUBLE) AS label,
         list_transform(string_split(split_part(line, ',', 2), ' '), lambda x: TRY_CAST(x AS DOUBLE)) AS features
  FROM reg_lines WHERE regexp_matches(line, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?,[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?( [+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?){7}$'))
SELECT point_id, label, features FROM points WHERE isfinite(label) AND list_bool_and(list_transform(features, lambda x: isfinite(x)))
