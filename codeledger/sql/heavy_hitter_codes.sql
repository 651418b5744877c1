SELECT c.publisher_id, c.hcpcs_code, CAST(c.n AS DOUBLE) AS est_rows
FROM (SELECT publisher_id, hcpcs_code, count(*) AS n FROM quarterly_list GROUP BY ALL) c
JOIN (SELECT publisher_id, count(*) AS total FROM quarterly_list GROUP BY ALL) t USING (publisher_id)
WHERE c.hcpcs_code IS NOT NULL AND c.n > 0.01 * t.total
