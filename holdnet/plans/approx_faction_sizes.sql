-- Member count per watched parent that has members.
WITH RECURSIVE rel AS (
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
)
SELECT seed, CAST(count(*) AS DOUBLE) AS approx_members FROM reach GROUP BY seed
