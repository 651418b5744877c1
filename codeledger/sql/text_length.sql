SELECT DISTINCT long_description, CAST(length(long_description) AS INTEGER) AS n_chars
FROM quarterly_list WHERE long_description IS NOT NULL
