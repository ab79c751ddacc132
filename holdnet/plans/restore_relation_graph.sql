WITH k AS (
  SELECT id, CASE WHEN bool_or(coalesce(type_code = 100, false)) THEN 'company'
                  WHEN bool_or(coalesce(type_code = 101, false)) THEN 'person'
                  WHEN bool_or(coalesce(type_code = 102, false)) THEN 'other' ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id)
SELECT r.src, r.dst, r.rel, coalesce(s.kind, 'unknown') AS src_kind, coalesce(d.kind, 'unknown') AS dst_kind
FROM relations r LEFT JOIN k s ON r.src = s.id LEFT JOIN k d ON r.dst = d.id
