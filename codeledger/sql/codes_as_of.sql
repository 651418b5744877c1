SELECT DISTINCT q.publisher_id, r.release_month, q.hcpcs_code, q.short_description, q.asc_grp, q.asc_dt, q.term_dt,
       q.action_cd
FROM quarterly_list q JOIN list_releases r USING (release_id)
WHERE r.published_on = (SELECT max(r2.published_on) FROM list_releases r2
                        WHERE r2.publisher_id = r.publisher_id AND r2.published_on <= DATE '2022-03-15'
                          AND r2.release_id IN (SELECT release_id FROM quarterly_list))
