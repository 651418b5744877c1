WITH months AS (
    SELECT publisher_id, release_month,
           row_number() OVER (PARTITION BY publisher_id ORDER BY release_month) AS month_no
    FROM (SELECT DISTINCT publisher_id, release_month FROM monthly) m
),
seen AS (
    SELECT DISTINCT q.publisher_id, q.hcpcs_code, q.short_description, q.release_month, m.month_no
    FROM monthly q JOIN months m USING (publisher_id, release_month)
    WHERE q.hcpcs_code IS NOT NULL AND q.short_description IS NOT NULL
)
SELECT publisher_id, hcpcs_code, short_description, min(release_month) AS valid_from, max(release_month) AS valid_to,
       CAST(count(*) AS INTEGER) AS n_months
FROM (SELECT *, month_no - row_number() OVER (PARTITION BY publisher_id, hcpcs_code, short_description
                                              ORDER BY month_no) AS island FROM seen) s
GROUP BY publisher_id, hcpcs_code, short_description, island
