SELECT release_id,
       CASE WHEN term_dt IS NULL THEN 'nan--'
            ELSE substr(replace(term_dt, '.0', ''), 1, 4) || '-' || substr(replace(term_dt, '.0', ''), 5, 2)
                 || '-' || substr(replace(term_dt, '.0', ''), 7, 2) END AS term_dt_text,
       count(*) AS row_count
FROM q_rows
GROUP BY ALL
