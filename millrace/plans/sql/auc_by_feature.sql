-- Per feature used as the score: ROC area from average ranks (ties count half)
-- and PR area as trapezoids from (0, first precision) over distinct scores.
WITH t AS (SELECT sample_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM svm_lines),
k AS (SELECT sample_id, string_split_regex(s, '\s+') AS toks FROM t WHERE s <> '' AND NOT starts_with(s, '#')),
p AS (SELECT sample_id, toks[1] AS lab, toks[2:] AS pairs FROM k),
ok AS (SELECT sample_id, CAST(lab AS DOUBLE) AS label,
              list_transform(pairs, lambda x: {'idx': CAST(split_part(x, ':', 1) AS BIGINT), 'v': CAST(split_part(x, ':', 2) AS DOUBLE)}) AS kv
       FROM p WHERE regexp_matches(lab, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         AND list_bool_and(list_transform(pairs, lambda x: regexp_matches(x, '^[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) IS NOT FALSE),
good AS (SELECT * FROM ok WHERE isfinite(label)
           AND list_bool_and(list_transform(kv, lambda e: e.idx >= 1 AND isfinite(e.v))) IS NOT FALSE),
width AS (SELECT max(list_max(list_transform(kv, lambda e: e.idx))) AS d FROM good),
samples AS (SELECT sample_id, label,
       list_transform(range(1, (SELECT coalesce(d, 0) FROM width) + 1),
                      lambda i: coalesce(list_last(list_transform(list_filter(kv, lambda e: e.idx = i), lambda e: e.v)), 0.0)) AS features
       FROM good),
long AS (SELECT CAST(unnest(range(1, len(features) + 1)) AS INTEGER) AS feature, unnest(features) AS score, label FROM samples),
ranked AS (SELECT feature, label, rank() OVER (PARTITION BY feature ORDER BY score)
                  + (count(*) OVER (PARTITION BY feature, score) - 1) / 2.0 AS r FROM long),
roc AS (SELECT feature, (sum(r) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
               / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label <> 1)) AS auc_roc FROM ranked GROUP BY feature),
g AS (SELECT feature, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM long GROUP BY feature, score),
c AS (SELECT feature, score, pos, neg,
             sum(pos) OVER (PARTITION BY feature ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY feature ORDER BY score DESC) AS fp,
             sum(pos) OVER (PARTITION BY feature) AS P FROM g),
pts AS (SELECT feature, score, tp / P AS recall, tp / (tp + fp) AS precision,
               lag(tp / P, 1, 0.0) OVER (PARTITION BY feature ORDER BY score DESC) AS recall0,
               lag(tp / (tp + fp)) OVER (PARTITION BY feature ORDER BY score DESC) AS precision0 FROM c),
pr AS (SELECT feature, sum((recall - recall0) * (precision + coalesce(precision0, precision)) / 2) AS auc_pr FROM pts GROUP BY feature)
SELECT roc.feature, roc.auc_roc, pr.auc_pr FROM roc JOIN pr ON roc.feature = pr.feature
