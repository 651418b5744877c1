SELECT * FROM asc_feed
