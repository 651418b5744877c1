SELECT publisher_id, action_cd, count(*) AS row_count FROM quarterly_list WHERE action_cd IS NOT NULL
GROUP BY ALL ORDER BY publisher_id, row_count DESC, action_cd
