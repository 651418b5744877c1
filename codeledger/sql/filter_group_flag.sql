SELECT * FROM quarterly_list WHERE asc_grp = 'YY'
