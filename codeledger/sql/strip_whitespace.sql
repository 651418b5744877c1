SELECT raw, regexp_replace(raw, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS stripped
FROM (SELECT DISTINCT CASE WHEN cell_a IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE cell_a END AS raw FROM (SELECT d.* FROM anweb_sheet_rows d JOIN q_layouts l ON l.release_id = d.release_id
      WHERE d.sheet_row > l.header_row + 1 AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)) d) x WHERE raw IS NOT NULL
