SELECT release_id, CAST(year(published_on) AS INTEGER) AS run_year, CAST(month(published_on) AS INTEGER) AS run_month,
       strftime(published_on, '%Y') AS run_year_text
FROM list_releases
