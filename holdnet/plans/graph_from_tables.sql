-- Listed vertices plus unlisted valid-stake ends, with listing flag and degree.
WITH kinds AS (
  SELECT id,
         CASE WHEN bool_or(type_code = 100) THEN 'company'
              WHEN bool_or(type_code = 101) THEN 'person'
              WHEN bool_or(type_code = 102) THEN 'other'
              ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id
), touch AS (
  SELECT src AS id FROM stakes WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0
  UNION ALL SELECT dst FROM stakes WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0 AND dst <> src
), degree AS (
  SELECT id, count(*) AS degree FROM touch GROUP BY id
), ids AS (
  SELECT id FROM kinds UNION SELECT id FROM degree
)
SELECT i.id, coalesce(k.kind, 'unknown') AS kind,
       CAST(CASE k.kind WHEN 'company' THEN 100 WHEN 'person' THEN 101 WHEN 'other' THEN 102 END AS INTEGER) AS type_code,
       k.id IS NOT NULL AS listed, coalesce(d.degree, 0) AS degree
FROM ids i LEFT JOIN kinds k ON k.id = i.id LEFT JOIN degree d ON d.id = i.id
