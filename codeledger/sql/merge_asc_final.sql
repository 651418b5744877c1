SELECT * FROM asc_merged
