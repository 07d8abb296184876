-- First two white-space separated tokens of each link line.
WITH pieces AS (
    SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p FROM link_lines
)
SELECT p[1] AS src, p[2] AS dst FROM pieces WHERE len(p) >= 2 AND p[1] <> ''
