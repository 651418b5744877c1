SELECT DISTINCT replace(raw, '.0', '') AS raw, substr(replace(raw, '.0', ''), 1, 4) AS year_part, substr(replace(raw, '.0', ''), 5, 2) AS month_part,
       substr(replace(raw, '.0', ''), 7, 2) AS day_part
FROM (SELECT CASE WHEN cell_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE cell_at END AS raw FROM (SELECT d.* FROM anweb_sheet_rows d JOIN q_layouts l ON l.release_id = d.release_id
      WHERE d.sheet_row > l.header_row + 1 AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)) d) x WHERE raw IS NOT NULL
