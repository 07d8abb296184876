-- Accuracy and label-weighted measures of the rule-based three-class prediction.
WITH stripped AS (
    SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM svm_lines WHERE line IS NOT NULL
), pieces AS (
    SELECT string_split_regex(s, '\s+') AS p FROM stripped WHERE s <> '' AND NOT starts_with(s, '#')
), fields AS (
    SELECT p[1] AS label_txt, p[2:] AS pairs,
           list_transform(p[2:], lambda x: TRY_CAST(regexp_extract(x, '^([0-9]+):([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$', 1) AS INTEGER)) AS idx,
           list_transform(p[2:], lambda x: TRY_CAST(regexp_extract(x, '^([0-9]+):([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$', 2) AS DOUBLE)) AS val
    FROM pieces
), kept AS (
    SELECT CAST(label_txt AS DOUBLE) AS label,
           CAST(list_transform(idx, lambda i: i - 1) AS INTEGER[]) AS indices,
           CAST(val AS DOUBLE[]) AS vals
    FROM fields
    WHERE regexp_matches(label_txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
      AND coalesce(list_bool_and(list_transform(pairs, lambda x: regexp_matches(x, '^([0-9]+):([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$'))), true)
      AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i > 0)), true)
      AND idx = list_sort(list_distinct(idx))
), sized AS (
    SELECT coalesce(max(list_max(indices)) + 1, 0) AS size FROM kept
), parsed AS (
    SELECT k.label, CAST(s.size AS INTEGER) AS size, k.indices, k.vals,
           CAST(list_transform(range(0, s.size), lambda d: coalesce(k.vals[list_position(k.indices, CAST(d AS INTEGER))], 0.0)) AS DOUBLE[]) AS x
    FROM kept k CROSS JOIN sized s
), classes AS (
    SELECT CAST(CASE WHEN coalesce(x[1], 0.0) >= coalesce(x[2], 0.0) AND coalesce(x[1], 0.0) >= coalesce(x[3], 0.0) THEN 0 WHEN coalesce(x[2], 0.0) >= coalesce(x[3], 0.0) THEN 1 ELSE 2 END AS DOUBLE) AS label,
           CAST(CASE WHEN coalesce(x[1], 0.0) >= coalesce(x[2], 0.0) AND coalesce(x[1], 0.0) >= coalesce(x[4], 0.0) THEN 0 WHEN coalesce(x[2], 0.0) >= coalesce(x[4], 0.0) THEN 1 ELSE 2 END AS DOUBLE) AS prediction
    FROM parsed
), per_class AS (
    SELECT c.label AS class,
           count(*) FILTER (WHERE k.label = c.label) AS n,
           count(*) FILTER (WHERE k.label = c.label AND k.prediction = c.label) AS tp,
           count(*) FILTER (WHERE k.label <> c.label AND k.prediction = c.label) AS fp,
           count(*) FILTER (WHERE k.label = c.label AND k.prediction <> c.label) AS fn,
           (SELECT count(*) FROM classes) AS total
    FROM (SELECT DISTINCT label FROM classes) c CROSS JOIN classes k
    GROUP BY c.label
), rates AS (
    SELECT class, n, tp, total,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r,
           CASE WHEN total - n = 0 THEN 0.0 ELSE fp / (total - n) END AS fpr
    FROM per_class
)
SELECT sum(tp) / max(total) AS accuracy, 1 - sum(tp) / max(total) AS error,
       sum(n * p) / max(total) AS weighted_precision,
       sum(n * r) / max(total) AS weighted_recall,
       sum(n * CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END) / max(total) AS weighted_f1,
       sum(n * CASE WHEN 0.25 * p + r = 0 THEN 0.0 ELSE 1.25 * p * r / (0.25 * p + r) END) / max(total) AS weighted_f05,
       sum(n * fpr) / max(total) AS weighted_fpr
FROM rates
