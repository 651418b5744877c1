SELECT * FROM asc_hcpcs_target
