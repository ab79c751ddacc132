-- Coded relation rows between two companies.
WITH kinds AS (
  SELECT id,
         CASE WHEN bool_or(type_code = 100) THEN 'company'
              WHEN bool_or(type_code = 101) THEN 'person'
              WHEN bool_or(type_code = 102) THEN 'other'
              ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id
), companies AS (SELECT id FROM kinds WHERE kind = 'company')
SELECT src, dst, rel FROM relations
WHERE rel IS NOT NULL AND src IN (SELECT id FROM companies) AND dst IN (SELECT id FROM companies)
