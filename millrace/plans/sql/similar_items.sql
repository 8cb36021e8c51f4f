-- The ten items whose ratings by the same users are most alike, by cosine.
WITH f AS (SELECT line_id, string_split(line, CASE WHEN contains(line, chr(9)) THEN chr(9) ELSE ',' END) AS p FROM rating_lines),
g AS (SELECT line_id, p[1] AS u, p[2] AS i, regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS r, regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS t FROM f WHERE len(p) >= 3),
ratings AS (SELECT line_id, CAST(u AS INTEGER) AS "user", CAST(i AS INTEGER) AS item, CAST(r AS DOUBLE) AS rating,
    CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS rated_at FROM g
  WHERE regexp_matches(u, '^-?[0-9]+$') AND regexp_matches(i, '^-?[0-9]+$')
    AND TRY_CAST(u AS INTEGER) IS NOT NULL AND TRY_CAST(i AS INTEGER) IS NOT NULL
    AND regexp_matches(r, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(CAST(r AS DOUBLE))),
latest AS (SELECT *, count(*) OVER (PARTITION BY "user", item) AS versions,
    row_number() OVER (PARTITION BY "user", item ORDER BY rated_at DESC NULLS LAST, line_id DESC, rating DESC) AS k FROM ratings),
r AS (SELECT "user", item, rating FROM latest WHERE k = 1),
norms AS (SELECT item, sum(rating * rating) AS norm FROM r GROUP BY item HAVING sum(rating * rating) > 0),
pairs AS (SELECT a.item, b.item AS similar_item, sum(a.rating * b.rating) AS dot, count(*) AS common_users
  FROM r a JOIN r b ON a."user" = b."user" AND a.item <> b.item GROUP BY a.item, b.item),
scored AS (SELECT p.item, similar_item, round(dot / sqrt(x.norm * y.norm), 9) AS similarity, common_users
  FROM pairs p JOIN norms x ON x.item = p.item JOIN norms y ON y.item = p.similar_item),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY similarity DESC, common_users DESC, similar_item) AS place FROM scored)
SELECT item, place, similar_item, similarity, common_users FROM ranked WHERE place <= 10
