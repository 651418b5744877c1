SELECT release_id, make_date(year(published_on), 1, 1) AS year_begin, make_date(year(published_on), 12, 31) AS year_end
FROM list_releases
