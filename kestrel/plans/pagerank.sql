-- Ten rounds of unnormalised PageRank; pages that receive nothing drop out.
WITH RECURSIVE pieces AS (
    SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p FROM link_lines
), edges AS (
    SELECT DISTINCT p[1] AS src, p[2] AS dst FROM pieces WHERE len(p) >= 2 AND p[1] <> ''
), degree AS (
    SELECT src, count(*) AS deg FROM edges GROUP BY src
), ranks(round, page, rank) AS (
    SELECT 0, src, 1.0::DOUBLE FROM degree
    UNION ALL
    SELECT r.round + 1, e.dst, 0.15 + 0.85 * sum(r.rank / d.deg)
    FROM ranks r JOIN edges e ON r.page = e.src JOIN degree d ON d.src = r.page
    WHERE r.round < 10
    GROUP BY r.round, e.dst
)
SELECT page, rank FROM ranks WHERE round = 10
