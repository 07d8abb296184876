-- Every linked page pair in both directions, once.
WITH pieces AS (
    SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p FROM link_lines
), edges AS (
    SELECT p[1] AS src, p[2] AS dst FROM pieces WHERE len(p) >= 2 AND p[1] <> ''
)
SELECT src, dst FROM edges UNION SELECT dst, src FROM edges
