-- Every hop of every company's climb with holder, weight and running stake.
WITH RECURSIVE kinds AS (
  SELECT id,
         CASE WHEN bool_or(type_code = 100) THEN 'company'
              WHEN bool_or(type_code = 101) THEN 'person'
              WHEN bool_or(type_code = 102) THEN 'other'
              ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id
), valid AS (
  SELECT src, dst, weight FROM stakes
  WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0
), best AS (
  SELECT dst, src, weight FROM (
    SELECT v.*, row_number() OVER (PARTITION BY dst ORDER BY weight DESC, src) AS rn
    FROM valid v JOIN kinds k ON k.id = v.src AND k.kind = 'company') t
  WHERE rn = 1
), walk(company_id, at_id, stake, depth, path, weight) AS (
  SELECT id, id, CAST(1 AS DOUBLE), 0, [id], CAST(NULL AS DOUBLE) FROM (SELECT id FROM kinds WHERE kind = 'company')
  UNION ALL
  SELECT company_id, b.src, stake * b.weight, depth + 1, list_append(path, b.src), b.weight
  FROM walk w JOIN best b ON b.dst = w.at_id
  WHERE NOT list_contains(path, b.src)
)
SELECT company_id, CAST(depth AS INTEGER) AS depth, at_id AS holder_id, weight, stake
FROM walk WHERE depth > 0
