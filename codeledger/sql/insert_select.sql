SELECT * FROM code_dim_main
UNION ALL
SELECT * FROM dim_feed
