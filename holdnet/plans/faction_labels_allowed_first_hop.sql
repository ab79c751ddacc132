-- Group labels when the first hop must be an allowed relation too.
WITH RECURSIVE rel AS (
  SELECT src, dst, rel FROM relations
  WHERE src IS NOT NULL AND dst IS NOT NULL AND rel IN (100, 101, 102, 103)
), seeds AS (
  SELECT DISTINCT parent_id AS seed FROM group_parents
), und AS (
  SELECT src AS a, dst AS b FROM rel UNION SELECT dst, src FROM rel
), reach(id, seed) AS (
  SELECT b, seed FROM und JOIN seeds ON a = seed
  UNION
  SELECT u.b, r.seed FROM reach r JOIN und u ON u.a = r.id
)
SELECT id, seed FROM reach
