-- Vertices by kind, relation rows by code, stake rows by validity.
WITH kinds AS (
  SELECT id,
         CASE WHEN bool_or(type_code = 100) THEN 'company'
              WHEN bool_or(type_code = 101) THEN 'person'
              WHEN bool_or(type_code = 102) THEN 'other'
              ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id
)
SELECT 'vertices' AS section, kind AS label, count(*) AS n FROM kinds GROUP BY kind
UNION ALL
SELECT 'relations', coalesce(CAST(rel AS VARCHAR), 'null'), count(*) FROM relations GROUP BY rel
UNION ALL
SELECT 'stakes', CASE WHEN weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0 THEN 'valid' ELSE 'invalid' END AS label, count(*) FROM stakes GROUP BY label
