SELECT * FROM asc_feed ORDER BY hcpc_cd NULLS LAST
