SELECT * FROM dim_feed
