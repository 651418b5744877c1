SELECT raw, CASE WHEN raw = 'YY' THEN 'Y' END AS recoded
FROM (SELECT DISTINCT CASE WHEN cell_af IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE cell_af END AS raw FROM (SELECT d.* FROM anweb_sheet_rows d JOIN q_layouts l ON l.release_id = d.release_id
      WHERE d.sheet_row > l.header_row + 1 AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)) d) x
