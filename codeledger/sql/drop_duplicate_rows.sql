SELECT a.release_id, coalesce(r.rows_in, 0) AS rows_in, coalesce(d.rows_distinct, 0) AS rows_distinct
FROM q_accepted a LEFT JOIN (SELECT release_id, count(*) AS rows_in FROM q_rows GROUP BY ALL) r USING (release_id)
LEFT JOIN (SELECT release_id, count(*) AS rows_distinct FROM quarterly_list GROUP BY ALL) d USING (release_id)
