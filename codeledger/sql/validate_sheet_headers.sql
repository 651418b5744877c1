SELECT release_id, sheet_name, column_letter, expected, found,
       coalesce(found = expected, false) AS ok,
       bool_and(coalesce(found = expected, false)) OVER (PARTITION BY release_id) AS release_ok
FROM (
    SELECT l.release_id, l.sheet_name, 'A' AS column_letter, 'HCPCS Code' AS expected, h.cell_a AS found
    FROM a_layouts l
    LEFT JOIN asc_sheet_rows h
      ON h.release_id = l.release_id AND h.sheet_name = l.sheet_name AND h.sheet_row = l.header_row + 1
    UNION ALL
    SELECT l.release_id, l.sheet_name, c.letter, c.expected,
           CASE c.letter WHEN 'A' THEN h.cell_a WHEN 'AG' THEN h.cell_ag WHEN 'AJ' THEN h.cell_aj
                WHEN 'AS' THEN h.cell_as WHEN 'AT' THEN h.cell_at WHEN 'AU' THEN h.cell_au END
    FROM q_layouts l
    CROSS JOIN (VALUES ('A', 'HCPC'), ('AG', 'ASC_DT'), ('AJ', 'OPPS_DT'), ('AS', 'ADD DT'),
                       ('AT', 'ACT EFF DT'), ('AU', 'TERM DT')) c(letter, expected)
    LEFT JOIN anweb_sheet_rows h ON h.release_id = l.release_id AND h.sheet_row = l.header_row + 1
) x
