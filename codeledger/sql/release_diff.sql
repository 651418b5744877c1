SELECT * FROM (
    WITH months AS (
        SELECT publisher_id, release_month,
               lag(release_month) OVER (PARTITION BY publisher_id ORDER BY release_month) AS prev_month
        FROM (SELECT DISTINCT publisher_id, release_month FROM monthly WHERE hcpcs_code IS NOT NULL) m
    ),
    codes AS (
        SELECT publisher_id, release_month, hcpcs_code,
               list_sort(list_distinct(list(short_description) FILTER (WHERE short_description IS NOT NULL))) AS descs
        FROM monthly WHERE hcpcs_code IS NOT NULL GROUP BY ALL
    ),
    cur AS (
        SELECT c.*, m.prev_month FROM codes c JOIN months m USING (publisher_id, release_month)
        WHERE m.prev_month IS NOT NULL
    ),
    prev AS (
        SELECT m.publisher_id, m.release_month, m.prev_month, c.hcpcs_code, c.descs
        FROM months m JOIN codes c ON c.publisher_id = m.publisher_id AND c.release_month = m.prev_month
    )
    SELECT coalesce(cur.publisher_id, prev.publisher_id) AS publisher_id,
           coalesce(cur.release_month, prev.release_month) AS release_month,
           coalesce(cur.prev_month, prev.prev_month) AS prev_month,
           coalesce(cur.hcpcs_code, prev.hcpcs_code) AS hcpcs_code,
           CASE WHEN prev.hcpcs_code IS NULL THEN 'added' WHEN cur.hcpcs_code IS NULL THEN 'removed'
                WHEN coalesce(cur.descs, []) <> coalesce(prev.descs, []) THEN 'changed' END AS change_kind
    FROM cur FULL OUTER JOIN prev
      ON cur.publisher_id = prev.publisher_id AND cur.release_month = prev.release_month
     AND cur.hcpcs_code = prev.hcpcs_code
) d
WHERE change_kind IS NOT NULL
