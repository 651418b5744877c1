SELECT * FROM asc_list
