SELECT publisher_id, hcpc_cd, hcpc_grp1_ind, hcpc_grp1_eff_dt, hcpc_grp1_end_dt, count(*) AS row_count
FROM asc_feed
WHERE publisher_id IS NOT NULL AND hcpc_cd IS NOT NULL AND hcpc_grp1_ind IS NOT NULL
  AND hcpc_grp1_eff_dt IS NOT NULL AND hcpc_grp1_end_dt IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
