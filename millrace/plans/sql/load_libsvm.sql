-- Dense LIBSVM samples: label, values at 1-based indices up to the largest index.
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
       FROM good)
SELECT sample_id, label, features FROM samples
