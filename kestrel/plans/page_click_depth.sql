-- Fewest links from the home page to every page, for graphs at most 60 links deep.
WITH RECURSIVE pieces AS (
    SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p FROM link_lines
), edges AS (
    SELECT DISTINCT p[1] AS src, p[2] AS dst FROM pieces WHERE len(p) >= 2 AND p[1] <> ''
), pages AS (
    SELECT src AS page FROM edges UNION SELECT dst FROM edges
), reached(page, depth) AS (
    SELECT page, 0 FROM pages WHERE page = '/'
    UNION
    SELECT dst, depth + 1 FROM reached JOIN edges ON src = page WHERE depth < 60
)
SELECT pages.page, min(depth) AS depth FROM pages LEFT JOIN reached USING (page) GROUP BY pages.page
