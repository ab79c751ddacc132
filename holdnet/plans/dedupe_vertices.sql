-- One vertex per listed id: preferred kind, its code, listings and conflicts.
SELECT id,
       CASE WHEN bool_or(type_code = 100) THEN 'company' WHEN bool_or(type_code = 101) THEN 'person'
            WHEN bool_or(type_code = 102) THEN 'other' ELSE 'unknown' END AS kind,
       CAST(CASE WHEN bool_or(type_code = 100) THEN 100 WHEN bool_or(type_code = 101) THEN 101
                 WHEN bool_or(type_code = 102) THEN 102 END AS INTEGER) AS type_code,
       count(*) AS n_listings,
       count(DISTINCT type_code) >= 2 AS conflicting
FROM nodes GROUP BY id
