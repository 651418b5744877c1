SELECT DISTINCT hcpcs_code, short_description, hcpcs_code || ' ' || short_description AS label FROM quarterly_list
