SELECT release_id, sheet_row,
       CASE WHEN regexp_full_match(regexp_replace(asc_dt, '\.0$', ''), '[0-9]{8}')
            THEN try_strptime(regexp_replace(asc_dt, '\.0$', ''), '%Y%m%d')::DATE END AS asc_dt,
       CASE WHEN regexp_full_match(regexp_replace(opps_dt, '\.0$', ''), '[0-9]{8}')
            THEN try_strptime(regexp_replace(opps_dt, '\.0$', ''), '%Y%m%d')::DATE END AS opps_dt,
       CASE WHEN regexp_full_match(regexp_replace(add_dt, '\.0$', ''), '[0-9]{8}')
            THEN try_strptime(regexp_replace(add_dt, '\.0$', ''), '%Y%m%d')::DATE END AS add_dt,
       CASE WHEN regexp_full_match(regexp_replace(act_eff_dt, '\.0$', ''), '[0-9]{8}')
            THEN try_strptime(regexp_replace(act_eff_dt, '\.0$', ''), '%Y%m%d')::DATE END AS act_eff_dt,
       CASE WHEN regexp_full_match(regexp_replace(term_dt, '\.0$', ''), '[0-9]{8}')
            THEN try_strptime(regexp_replace(term_dt, '\.0$', ''), '%Y%m%d')::DATE END AS term_dt
FROM q_rows
