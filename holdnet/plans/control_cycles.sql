-- Cross-holding loops of best-holder pointers and the companies ending in each.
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
), walk(company_id, at_id, stake, depth, path) AS (
  SELECT id, id, CAST(1 AS DOUBLE), 0, [id] FROM kinds WHERE kind = 'company'
  UNION ALL
  SELECT company_id, b.src, stake * b.weight, depth + 1, list_append(path, b.src)
  FROM walk w JOIN best b ON b.dst = w.at_id
  WHERE NOT list_contains(path, b.src)
), tip AS (
  SELECT * FROM walk QUALIFY depth = max(depth) OVER (PARTITION BY company_id)
), ended AS (
  SELECT tip.company_id, tip.path, b.src AS next_id FROM tip JOIN best b ON b.dst = tip.at_id
), loops AS (
  SELECT DISTINCT list_sort(path) AS members FROM ended WHERE next_id = company_id
), member_of AS (
  SELECT members[1] AS cycle_id, members, unnest(members) AS member FROM loops
)
SELECT m.cycle_id, any_value(m.members) AS members, CAST(len(any_value(m.members)) AS INTEGER) AS length,
       count(*) AS n_feeding
FROM ended e JOIN member_of m ON m.member = e.next_id GROUP BY m.cycle_id
