-- LIBSVM lines that are neither blank nor comments and do not parse.
WITH stripped AS (
    SELECT line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM svm_lines WHERE line IS NOT NULL
), pieces AS (
    SELECT line, string_split_regex(s, '\s+') AS p FROM stripped WHERE s <> '' AND NOT starts_with(s, '#')
), fields AS (
    SELECT line, p[1] AS label_txt, p[2:] AS pairs,
           list_transform(p[2:], lambda x: TRY_CAST(regexp_extract(x, '^([0-9]+):([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$', 1) AS INTEGER)) AS idx
    FROM pieces
)
SELECT line FROM fields
WHERE NOT (
    regexp_matches(label_txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND coalesce(list_bool_and(list_transform(pairs, lambda x: regexp_matches(x, '^([0-9]+):([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$'))), true)
    AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i > 0)), true)
    AND idx = list_sort(list_distinct(idx))
)
