-- Members per watched parent split by kind, zero for parents without members.
WITH RECURSIVE kinds AS (
  SELECT id,
         CASE WHEN bool_or(type_code = 100) THEN 'company'
              WHEN bool_or(type_code = 101) THEN 'person'
              WHEN bool_or(type_code = 102) THEN 'other'
              ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id
), rel AS (
  SELECT src, dst, rel FROM relations
  WHERE src IS NOT NULL AND dst IS NOT NULL AND rel IS NOT NULL
), seeds AS (
  SELECT DISTINCT parent_id AS seed FROM group_parents
), und AS (
  SELECT src AS a, dst AS b, rel FROM rel UNION SELECT dst, src, rel FROM rel
), reach(id, seed) AS (
  SELECT b, seed FROM und JOIN seeds ON a = seed
  UNION
  SELECT u.b, r.seed FROM reach r JOIN und u ON u.a = r.id WHERE u.rel IN (100, 101, 102, 103)
), lk AS (
  SELECT r.seed, coalesce(k.kind, 'unknown') AS kind FROM reach r LEFT JOIN kinds k ON k.id = r.id
)
SELECT s.seed,
       count(lk.kind) AS n_members,
       count(*) FILTER (WHERE lk.kind = 'company') AS n_companies,
       count(*) FILTER (WHERE lk.kind = 'person') AS n_persons,
       count(*) FILTER (WHERE lk.kind = 'other') AS n_other,
       count(*) FILTER (WHERE lk.kind = 'unknown') AS n_unknown
FROM seeds s LEFT JOIN lk ON lk.seed = s.seed GROUP BY s.seed
