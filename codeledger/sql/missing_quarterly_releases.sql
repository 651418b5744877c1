SELECT p.publisher_id, m.missing_month
FROM (SELECT DISTINCT publisher_id FROM list_releases) p
CROSS JOIN (SELECT make_date(y, mo, 1) AS missing_month FROM range(2014, 2027) t(y), (VALUES (1), (4), (7), (10)) q(mo)) m
WHERE NOT EXISTS (SELECT 1 FROM list_releases r WHERE r.publisher_id = p.publisher_id AND r.list_kind = 'quarterly'
                  AND r.release_month = m.missing_month)
