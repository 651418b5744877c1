SELECT raw, CASE WHEN length(raw) IN (3, 4) THEN lpad(raw, 5, '0') ELSE raw END AS repaired
FROM (SELECT DISTINCT CASE WHEN cell_a IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE cell_a END AS raw FROM (SELECT d.* FROM asc_sheet_rows d JOIN a_layouts l ON l.release_id = d.release_id AND l.sheet_name = d.sheet_name
      WHERE d.sheet_row > l.header_row + 1 AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)) d) x WHERE raw IS NOT NULL
