SELECT * FROM (
    SELECT p.publisher_id, p.hcpcs_code,
           CASE WHEN len(p.v) > 0 THEN array_to_string(p.v, ' | ') END AS published,
           CASE WHEN len(l.v) > 0 THEN array_to_string(l.v, ' | ') END AS lookup
    FROM (
        SELECT publisher_id, hcpcs_code,
               list_sort(list_distinct(list(long_description) FILTER (WHERE long_description IS NOT NULL))) AS v
        FROM monthly m
        WHERE hcpcs_code IS NOT NULL
          AND release_month = (SELECT max(release_month) FROM monthly m2
                               WHERE m2.publisher_id = m.publisher_id AND m2.hcpcs_code = m.hcpcs_code)
        GROUP BY ALL
    ) p
    JOIN (
        SELECT hcpc, list_sort(list_distinct(list(descriptor) FILTER (WHERE descriptor IS NOT NULL))) AS v
        FROM hcpcs_codes GROUP BY ALL
    ) l ON l.hcpc = p.hcpcs_code
) x
WHERE published IS DISTINCT FROM lookup
