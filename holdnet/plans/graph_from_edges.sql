-- Vertex set of the valid stake ends, unlisted ids typed 110.
WITH kinds AS (
  SELECT id,
         CASE WHEN bool_or(type_code = 100) THEN 'company'
              WHEN bool_or(type_code = 101) THEN 'person'
              WHEN bool_or(type_code = 102) THEN 'other'
              ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id
), ends AS (
  SELECT src AS id FROM stakes WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0 UNION SELECT dst FROM stakes WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0
)
SELECT e.id,
       CASE WHEN k.kind IN ('company', 'person', 'other') THEN k.kind ELSE 'unlisted' END AS kind,
       CAST(CASE k.kind WHEN 'company' THEN 100 WHEN 'person' THEN 101 WHEN 'other' THEN 102 ELSE 110 END AS INTEGER) AS type_code
FROM ends e LEFT JOIN kinds k ON k.id = e.id
