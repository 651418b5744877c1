current_asc AS (
    SELECT l.* FROM asc_list l
    JOIN list_releases r USING (release_id)
    WHERE r.published_on = (
        SELECT max(r2.published_on) FROM list_releases r2
        WHERE r2.publisher_id = r.publisher_id AND r2.published_on <= DATE '2025-07-15'
          AND r2.release_id IN (SELECT release_id FROM asc_list))
),
asc_feed AS (
    SELECT DISTINCT g.publisher_id, g.hcpcs_code AS hcpc_cd,
           CASE WHEN g.asc_grp = 'YY' THEN 'Y' END AS hcpc_grp1_ind,
           g.asc_dt AS hcpc_grp1_eff_dt, g.term_dt AS hcpc_grp1_end_dt,
           CAST(NULL AS VARCHAR) AS hcpc_grp2_ind,
           a.hcpcs_asc_excluded_dt AS hcpc_grp2_eff_dt, a.last_edit_date AS hcpc_grp2_end_dt,
           CAST(NULL AS VARCHAR) AS hcpc_grp3_ind, CAST(NULL AS DATE) AS hcpc_grp3_eff_dt,
           CAST(NULL AS DATE) AS hcpc_grp3_end_dt
    FROM quarterly_list g
    LEFT JOIN current_asc a ON a.publisher_id = g.publisher_id AND a.hcpcs_code = g.hcpcs_code
    WHERE g.asc_grp = 'YY' AND CAST(g.clndr_hcpcs_yr_num AS INTEGER) >= 2025 - 6
),
asc_resolved AS (
    SELECT * FROM asc_feed
    WHERE publisher_id IS NOT NULL AND hcpc_cd IS NOT NULL AND hcpc_grp1_ind IS NOT NULL
      AND hcpc_grp1_eff_dt IS NOT NULL AND hcpc_grp1_end_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY publisher_id, hcpc_cd, hcpc_grp1_ind, hcpc_grp1_eff_dt, hcpc_grp1_end_dt
        ORDER BY hcpc_grp2_eff_dt DESC NULLS LAST, hcpc_grp2_end_dt DESC NULLS LAST) = 1
),
asc_merged AS (
    SELECT t.publisher_id, t.hcpc_cd, t.hcpc_grp1_ind, t.hcpc_grp1_eff_dt, t.hcpc_grp1_end_dt, t.hcpc_grp2_ind,
           CASE WHEN r.hcpc_cd IS NOT NULL THEN r.hcpc_grp2_eff_dt ELSE t.hcpc_grp2_eff_dt END AS hcpc_grp2_eff_dt,
           CASE WHEN r.hcpc_cd IS NOT NULL THEN r.hcpc_grp2_end_dt ELSE t.hcpc_grp2_end_dt END AS hcpc_grp2_end_dt,
           t.hcpc_grp3_ind, t.hcpc_grp3_eff_dt, t.hcpc_grp3_end_dt
    FROM asc_hcpcs_target t
    LEFT JOIN asc_resolved r
      ON r.publisher_id = t.publisher_id AND r.hcpc_cd = t.hcpc_cd AND r.hcpc_grp1_ind = t.hcpc_grp1_ind
     AND r.hcpc_grp1_eff_dt = t.hcpc_grp1_eff_dt AND r.hcpc_grp1_end_dt = t.hcpc_grp1_end_dt
    UNION ALL
    SELECT r.* FROM asc_resolved r
    WHERE NOT EXISTS (
        SELECT 1 FROM asc_hcpcs_target t
        WHERE r.publisher_id = t.publisher_id AND r.hcpc_cd = t.hcpc_cd AND r.hcpc_grp1_ind = t.hcpc_grp1_ind
          AND r.hcpc_grp1_eff_dt = t.hcpc_grp1_eff_dt AND r.hcpc_grp1_end_dt = t.hcpc_grp1_end_dt)
    UNION ALL
    SELECT * FROM asc_feed
    WHERE publisher_id IS NULL OR hcpc_cd IS NULL OR hcpc_grp1_ind IS NULL
       OR hcpc_grp1_eff_dt IS NULL OR hcpc_grp1_end_dt IS NULL
),
dim_feed AS (
    SELECT publisher_id, hcpcs_code, short_description AS hcpcs_description, hcpcs_group,
           asc_dt AS hcpcs_group_begin_dt, term_dt AS hcpcs_group_end_dt, add_dt AS added_to_file_date,
           DATE '2025-07-31' AS last_edit_date, 'new data process from CMS-site by etl' AS user_id
    FROM (
        SELECT DISTINCT publisher_id, hcpcs_code, clndr_hcpcs_yr_num, short_description,
               CASE WHEN asc_grp = 'YY' THEN 'Y' END AS hcpcs_group, asc_dt, term_dt, add_dt, act_eff_dt
        FROM quarterly_list
        WHERE CAST(clndr_hcpcs_yr_num AS INTEGER) = 2025
    ) v
),
dim_resolved AS (
    SELECT * FROM dim_feed
    WHERE publisher_id IS NOT NULL AND hcpcs_code IS NOT NULL AND hcpcs_description IS NOT NULL
      AND hcpcs_group_begin_dt IS NOT NULL AND added_to_file_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY publisher_id, hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date
        ORDER BY hcpcs_group DESC NULLS LAST, hcpcs_group_end_dt DESC NULLS LAST) = 1
),
dim_targets AS (
    SELECT 'main' AS target, * FROM code_dim_main
    UNION ALL
    SELECT 'mirror' AS target, * FROM code_dim_mirror
),
dim_merged AS (
    SELECT t.target, t.publisher_id, t.hcpcs_code, t.hcpcs_description,
           CASE WHEN r.hcpcs_code IS NOT NULL THEN r.hcpcs_group ELSE t.hcpcs_group END AS hcpcs_group,
           t.hcpcs_group_begin_dt,
           CASE WHEN r.hcpcs_code IS NOT NULL THEN r.hcpcs_group_end_dt ELSE t.hcpcs_group_end_dt END AS hcpcs_group_end_dt,
           t.added_to_file_date,
           CASE WHEN r.hcpcs_code IS NOT NULL THEN r.last_edit_date ELSE t.last_edit_date END AS last_edit_date,
           CASE WHEN r.hcpcs_code IS NOT NULL THEN r.user_id ELSE t.user_id END AS user_id
    FROM dim_targets t
    LEFT JOIN dim_resolved r
      ON r.publisher_id = t.publisher_id AND r.hcpcs_code = t.hcpcs_code
     AND r.hcpcs_description = t.hcpcs_description AND r.hcpcs_group_begin_dt = t.hcpcs_group_begin_dt
     AND r.added_to_file_date = t.added_to_file_date
    UNION ALL
    SELECT n.target, r.* FROM dim_resolved r CROSS JOIN (VALUES ('main'), ('mirror')) n(target)
    WHERE NOT EXISTS (
        SELECT 1 FROM dim_targets t
        WHERE t.target = n.target AND r.publisher_id = t.publisher_id AND r.hcpcs_code = t.hcpcs_code
          AND r.hcpcs_description = t.hcpcs_description AND r.hcpcs_group_begin_dt = t.hcpcs_group_begin_dt
          AND r.added_to_file_date = t.added_to_file_date)
    UNION ALL
    SELECT n.target, f.* FROM dim_feed f CROSS JOIN (VALUES ('main'), ('mirror')) n(target)
    WHERE f.publisher_id IS NULL OR f.hcpcs_code IS NULL OR f.hcpcs_description IS NULL
       OR f.hcpcs_group_begin_dt IS NULL OR f.added_to_file_date IS NULL
),
versions AS (
    SELECT DISTINCT publisher_id, hcpcs_code, clndr_hcpcs_yr_num, short_description,
           CASE WHEN asc_grp = 'YY' THEN 'Y' END AS hcpcs_group, asc_dt, term_dt, add_dt, act_eff_dt
    FROM quarterly_list
),
ranked_versions AS (
    SELECT *, CAST(rank() OVER (PARTITION BY publisher_id, hcpcs_code
                                ORDER BY clndr_hcpcs_yr_num DESC NULLS FIRST, act_eff_dt DESC NULLS FIRST) AS INTEGER)
              AS version_rank
    FROM versions
),
monthly AS (
    SELECT q.*, r.release_month FROM quarterly_list q JOIN list_releases r USING (release_id)
)
