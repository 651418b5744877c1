WITH RECURSIVE nodes AS (
    SELECT DISTINCT publisher_id, hcpcs_code AS node FROM quarterly_list WHERE hcpcs_code IS NOT NULL
    UNION
    SELECT DISTINCT publisher_id, x FROM quarterly_list,
        unnest([xref1, xref2, xref3, xref4, xref5]) t(x) WHERE x IS NOT NULL
),
edges AS (
    SELECT DISTINCT publisher_id, hcpcs_code AS a, x AS b FROM quarterly_list,
        unnest([xref1, xref2, xref3, xref4, xref5]) t(x) WHERE x IS NOT NULL AND hcpcs_code IS NOT NULL
),
links AS (SELECT publisher_id, a, b FROM edges UNION SELECT publisher_id, b, a FROM edges),
reach(publisher_id, node, other) AS (
    SELECT publisher_id, node, node FROM nodes
    UNION
    SELECT r.publisher_id, r.node, l.b FROM reach r JOIN links l ON l.publisher_id = r.publisher_id AND l.a = r.other
)
SELECT publisher_id, node AS hcpcs_code, min(other) AS component FROM reach GROUP BY ALL
