layout_numbers AS (
    SELECT l.*, list_transform(string_split(l.use_columns, ','), lambda x: upper(trim(x))) AS items
    FROM sheet_layouts l
),
layout_flat AS (
    SELECT layout_id, flatten(list_transform(list_filter(items, lambda x: x <> ''), lambda x:
        CASE WHEN contains(x, ':') THEN
            range(list_reduce(list_transform(string_split(trim(split_part(x, ':', 1)), ''), lambda c: ascii(c) - 64), lambda a, b: a * 26 + b),
                  list_reduce(list_transform(string_split(trim(split_part(x, ':', 2)), ''), lambda c: ascii(c) - 64), lambda a, b: a * 26 + b) + 1)
        ELSE [list_reduce(list_transform(string_split(x, ''), lambda c: ascii(c) - 64), lambda a, b: a * 26 + b)] END)) AS nums
    FROM layout_numbers
),
layout_letters AS (
    SELECT layout_id, CAST(row_number() OVER (PARTITION BY layout_id ORDER BY first_pos) AS INTEGER) AS col_position,
           CASE WHEN n <= 26 THEN chr(CAST(64 + n AS INTEGER)) ELSE chr(CAST(64 + (n - 1) // 26 AS INTEGER)) || chr(CAST(65 + (n - 1) % 26 AS INTEGER)) END AS column_letter
    FROM (
        SELECT layout_id, n, min(pos) AS first_pos
        FROM (SELECT layout_id, unnest(nums) AS n, unnest(range(1, len(nums) + 1)) AS pos FROM layout_flat) u
        GROUP BY ALL
    ) d
),
sheet_cells AS (
    SELECT release_id, NULL::VARCHAR AS sheet_name, sheet_row, upper(substr(col, 6)) AS column_letter, v AS cell_value,
           'quarterly' AS kind
    FROM (UNPIVOT anweb_sheet_rows ON COLUMNS('cell_.*') INTO NAME col VALUE v)
    UNION ALL
    SELECT release_id, sheet_name, sheet_row, upper(substr(col, 6)), v, 'asc'
    FROM (UNPIVOT asc_sheet_rows ON COLUMNS('cell_.*') INTO NAME col VALUE v)
),
scanned AS (
    SELECT c.release_id, l.sheet_name, c.sheet_row, c.column_letter, c.cell_value,
           CASE WHEN l.sheet_role = 'quarterly' THEN 'quarterly' ELSE 'asc' END AS kind
    FROM sheet_layouts l
    JOIN layout_letters ll USING (layout_id)
    JOIN sheet_cells c
      ON c.release_id = l.release_id AND c.column_letter = ll.column_letter
     AND ((l.sheet_role = 'quarterly' AND c.kind = 'quarterly')
          OR (l.sheet_role <> 'quarterly' AND c.kind = 'asc' AND c.sheet_name = l.sheet_name))
    WHERE c.sheet_row > l.header_row + 1 AND (l.row_cap IS NULL OR c.sheet_row <= l.header_row + 1 + l.row_cap)
),
tokened AS (
    SELECT release_id, sheet_name, sheet_row, column_letter,
           CASE WHEN cell_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')
                  OR (kind = 'quarterly' AND cell_value IN ('0', '0.0')) THEN NULL ELSE cell_value END AS cell_value
    FROM scanned
)
