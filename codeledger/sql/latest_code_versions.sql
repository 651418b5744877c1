SELECT * FROM ranked_versions WHERE version_rank = 1
