-- Labelled vertices with kind, type code and sorted seeds.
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
), members AS (
  SELECT r.id, coalesce(k.kind, 'unknown') AS kind,
         CAST(CASE coalesce(k.kind, 'unknown') WHEN 'company' THEN 100 WHEN 'person' THEN 101
              WHEN 'other' THEN 102 END AS INTEGER) AS type_code,
         list_sort(list_distinct(list(r.seed))) AS seeds
  FROM reach r LEFT JOIN kinds k ON k.id = r.id GROUP BY r.id, k.kind
)
SELECT id, kind, type_code, seeds FROM members
