SELECT release_id,
       CAST(CASE WHEN month(published_on) >= 8 THEN year(published_on) + 1 ELSE year(published_on) END AS INTEGER)
           AS effective_year
FROM list_releases
