SELECT raw,
       CASE WHEN regexp_full_match(regexp_replace(raw, '\.0$', ''), '[0-9]{8}')
            THEN try_strptime(regexp_replace(raw, '\.0$', ''), '%Y%m%d')::DATE END AS as_date,
       substr(replace(raw, '.0', ''), 1, 4) || '-' || substr(replace(raw, '.0', ''), 5, 2) || '-'
           || substr(replace(raw, '.0', ''), 7, 2) AS as_text
FROM (SELECT DISTINCT raw FROM (
    SELECT CASE WHEN cell_ag IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE cell_ag END AS raw FROM (SELECT d.* FROM anweb_sheet_rows d JOIN q_layouts l ON l.release_id = d.release_id
      WHERE d.sheet_row > l.header_row + 1 AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)) d UNION ALL SELECT CASE WHEN cell_aj IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE cell_aj END FROM (SELECT d.* FROM anweb_sheet_rows d JOIN q_layouts l ON l.release_id = d.release_id
      WHERE d.sheet_row > l.header_row + 1 AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)) d
    UNION ALL SELECT CASE WHEN cell_as IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE cell_as END FROM (SELECT d.* FROM anweb_sheet_rows d JOIN q_layouts l ON l.release_id = d.release_id
      WHERE d.sheet_row > l.header_row + 1 AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)) d UNION ALL SELECT CASE WHEN cell_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE cell_at END FROM (SELECT d.* FROM anweb_sheet_rows d JOIN q_layouts l ON l.release_id = d.release_id
      WHERE d.sheet_row > l.header_row + 1 AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)) d
    UNION ALL SELECT CASE WHEN cell_au IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE cell_au END FROM (SELECT d.* FROM anweb_sheet_rows d JOIN q_layouts l ON l.release_id = d.release_id
      WHERE d.sheet_row > l.header_row + 1 AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)) d) u) x WHERE raw IS NOT NULL
