SELECT release_id, sheet_row,
       CASE WHEN add_dt IS NULL THEN 'nan--' ELSE substr(replace(add_dt, '.0', ''), 1, 4) || '-'
            || substr(replace(add_dt, '.0', ''), 5, 2) || '-' || substr(replace(add_dt, '.0', ''), 7, 2) END AS add_dt_text,
       CASE WHEN act_eff_dt IS NULL THEN 'nan--' ELSE substr(replace(act_eff_dt, '.0', ''), 1, 4) || '-'
            || substr(replace(act_eff_dt, '.0', ''), 5, 2) || '-' || substr(replace(act_eff_dt, '.0', ''), 7, 2) END
           AS act_eff_dt_text,
       CASE WHEN term_dt IS NULL THEN 'nan--' ELSE substr(replace(term_dt, '.0', ''), 1, 4) || '-'
            || substr(replace(term_dt, '.0', ''), 5, 2) || '-' || substr(replace(term_dt, '.0', ''), 7, 2) END AS term_dt_text
FROM q_rows
