WITH ar AS (
    SELECT DISTINCT a.release_id, r.publisher_id, r.release_month FROM asc_list a JOIN list_releases r USING (release_id)
),
qm AS (
    SELECT DISTINCT r.publisher_id, r.release_month FROM quarterly_list q JOIN list_releases r USING (release_id)
),
cur AS (
    SELECT ar.release_id, ar.publisher_id,
           (SELECT max(qm.release_month) FROM qm WHERE qm.publisher_id = ar.publisher_id
                                              AND qm.release_month <= ar.release_month) AS list_month
    FROM ar
)
SELECT DISTINCT a.release_id, c.publisher_id, a.hcpcs_code, c.list_month
FROM asc_list a JOIN cur c USING (release_id)
WHERE c.list_month IS NOT NULL AND a.hcpcs_code IS NOT NULL AND regexp_matches(a.hcpcs_code, '^\p{L}')
  AND NOT EXISTS (SELECT 1 FROM monthly m WHERE m.publisher_id = c.publisher_id AND m.release_month = c.list_month
                  AND m.hcpcs_code = a.hcpcs_code)
