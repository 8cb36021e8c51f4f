-- Multinomial naive Bayes with smoothing 1: smoothed priors and per-label feature likelihoods.
WITH points AS (
  SELECT point_id, TRY_CAST(split_part(line, ',', 1) AS DOUBLE) AS label,
         list_transform(string_split(split_part(line, ',', 2), ' '), lambda x: TRY_CAST(x AS DOUBLE)) AS features
  FROM class_lines WHERE regexp_matches(line, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?,[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? [+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? [+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
ok AS (SELECT * FROM points WHERE isfinite(label) AND list_bool_and(list_transform(features, lambda x: isfinite(x)))),
n AS (SELECT count(*) AS n, count(DISTINCT label) AS k FROM ok),
s AS (SELECT label, count(*) AS nc, sum(features[1]) AS s0, sum(features[2]) AS s1, sum(features[3]) AS s2 FROM ok GROUP BY label),
u AS (SELECT label, nc, s0 + s1 + s2 AS t, unnest([0, 1, 2]) AS feature, unnest([s0, s1, s2]) AS sj FROM s)
SELECT label, (nc + 1.0) / (n.n + n.k) AS prior, CAST(feature AS INTEGER) AS feature, (sj + 1.0) / (t + 3) AS likelihood FROM u, n
