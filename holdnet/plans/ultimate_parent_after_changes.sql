-- Ultimate parents on the stakes after the whole change feed.
WITH RECURSIVE kinds AS (
  SELECT id,
         CASE WHEN bool_or(type_code = 100) THEN 'company'
              WHEN bool_or(type_code = 101) THEN 'person'
              WHEN bool_or(type_code = 102) THEN 'other'
              ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id
), u AS (SELECT DISTINCT ON (change_id) * FROM stake_changes),
win AS (
  SELECT * FROM u WHERE (op = 'D' OR (op = 'U' AND weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0))
  QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
  SELECT s.src, s.dst, s.weight FROM stakes s
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.src = s.src AND w.dst = s.dst)
  UNION ALL SELECT src, dst, weight FROM win WHERE op = 'U'
), valid AS (
  SELECT src, dst, weight FROM merged
  WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0
), best AS (
  SELECT dst, src, weight FROM (
    SELECT v.*, row_number() OVER (PARTITION BY dst ORDER BY weight DESC, src) AS rn
    FROM valid v JOIN kinds k ON k.id = v.src AND k.kind = 'company') t
  WHERE rn = 1
), walk(company_id, at_id, stake, depth, path) AS (
  SELECT id, id, CAST(1 AS DOUBLE), 0, [id] FROM kinds WHERE kind = 'company'
  UNION ALL
  SELECT company_id, b.src, stake * b.weight, depth + 1, list_append(path, b.src)
  FROM walk w JOIN best b ON b.dst = w.at_id
  WHERE NOT list_contains(path, b.src)
), tip AS (
  SELECT * FROM walk QUALIFY depth = max(depth) OVER (PARTITION BY company_id)
)
SELECT company_id,
       CASE WHEN b.dst IS NULL AND depth > 0 THEN at_id END AS parent_id,
       CASE WHEN b.dst IS NULL AND depth > 0 THEN stake END AS stake,
       CAST(depth AS INTEGER) AS depth,
       CASE WHEN b.dst IS NOT NULL THEN 'cycle' WHEN depth = 0 THEN 'no_parent' ELSE 'ok' END AS status
FROM tip LEFT JOIN best b ON b.dst = tip.at_id
