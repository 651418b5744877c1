SELECT * FROM quarterly_list
