-- Spread of cumulative stakes below each ultimate parent, by depth.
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
), tip AS (
  SELECT * FROM walk QUALIFY depth = max(depth) OVER (PARTITION BY company_id)
), parents AS (
  SELECT company_id,
         CASE WHEN b.dst IS NULL AND depth > 0 THEN at_id END AS parent_id,
         CASE WHEN b.dst IS NULL AND depth > 0 THEN stake END AS stake,
         CAST(depth AS INTEGER) AS depth,
         CASE WHEN b.dst IS NOT NULL THEN 'cycle' WHEN depth = 0 THEN 'no_parent' ELSE 'ok' END AS status
  FROM tip LEFT JOIN best b ON b.dst = tip.at_id
), ranked AS (
  SELECT parent_id, depth, stake, count(*) OVER (PARTITION BY parent_id, depth) AS n, row_number() OVER (PARTITION BY parent_id, depth ORDER BY stake) AS k
  FROM parents WHERE status = 'ok'
)
SELECT parent_id, depth, count(*) AS n_companies, min(stake) AS min_stake,
       min(stake) FILTER (4 * k >= n) AS q25, min(stake) FILTER (2 * k >= n) AS q50,
       min(stake) FILTER (4 * k >= 3 * n) AS q75, max(stake) AS max_stake, avg(stake) AS mean_stake
FROM ranked GROUP BY parent_id, depth
