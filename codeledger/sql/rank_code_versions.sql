SELECT * FROM ranked_versions
