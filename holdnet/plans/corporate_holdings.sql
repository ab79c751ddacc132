-- Valid stakes held by companies.
WITH kinds AS (
  SELECT id,
         CASE WHEN bool_or(type_code = 100) THEN 'company'
              WHEN bool_or(type_code = 101) THEN 'person'
              WHEN bool_or(type_code = 102) THEN 'other'
              ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id
)
SELECT s.src, s.dst, s.weight FROM stakes s JOIN kinds k ON k.id = s.src AND k.kind = 'company'
WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0
