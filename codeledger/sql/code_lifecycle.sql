SELECT publisher_id, hcpcs_code, min(release_month) AS first_month, max(release_month) AS last_month,
       CAST(count(DISTINCT release_month) AS INTEGER) AS n_months, max(term_dt) AS last_term_dt
FROM monthly WHERE hcpcs_code IS NOT NULL GROUP BY ALL
