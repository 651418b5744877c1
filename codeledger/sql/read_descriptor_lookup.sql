SELECT hcpc, descriptor FROM hcpcs_codes
