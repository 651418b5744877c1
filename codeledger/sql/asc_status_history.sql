WITH rows AS (
    SELECT a.*, r.release_month FROM asc_list a JOIN list_releases r USING (release_id)
),
months AS (SELECT DISTINCT publisher_id, release_month FROM rows),
codes AS (SELECT publisher_id, hcpcs_code, min(release_month) AS first_month FROM rows
          WHERE hcpcs_code IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT c.publisher_id, c.hcpcs_code, m.release_month,
           CASE WHEN bool_or(r.hcpcs_asc_excluded = 'N') AND bool_or(r.hcpcs_asc_excluded = 'Y') THEN 'both'
                WHEN bool_or(r.hcpcs_asc_excluded = 'Y') THEN 'excluded'
                WHEN bool_or(r.hcpcs_asc_excluded = 'N') THEN 'approved'
                ELSE 'absent' END AS status
    FROM codes c JOIN months m ON m.publisher_id = c.publisher_id AND m.release_month >= c.first_month
    LEFT JOIN rows r ON r.publisher_id = c.publisher_id AND r.hcpcs_code = c.hcpcs_code
                    AND r.release_month = m.release_month
    GROUP BY ALL
)
SELECT publisher_id, hcpcs_code, release_month, status, prev_status FROM (
    SELECT *, lag(status) OVER (PARTITION BY publisher_id, hcpcs_code ORDER BY release_month) AS prev_status FROM grid
) g WHERE prev_status IS NULL OR prev_status <> status
