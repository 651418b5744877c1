SELECT *, CAST(rank() OVER (PARTITION BY publisher_id, hcpcs_code ORDER BY version_rank) AS INTEGER) AS rerank
FROM ranked_versions
