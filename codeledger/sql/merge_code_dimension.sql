SELECT * FROM dim_merged
