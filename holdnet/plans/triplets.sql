-- Valid stakes with the kinds of both ends.
WITH kinds AS (
  SELECT id,
         CASE WHEN bool_or(type_code = 100) THEN 'company'
              WHEN bool_or(type_code = 101) THEN 'person'
              WHEN bool_or(type_code = 102) THEN 'other'
              ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id
)
SELECT s.src, s.dst, s.weight, coalesce(a.kind, 'unknown') AS src_kind, coalesce(b.kind, 'unknown') AS dst_kind
FROM stakes s LEFT JOIN kinds a ON a.id = s.src LEFT JOIN kinds b ON b.id = s.dst
WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0
