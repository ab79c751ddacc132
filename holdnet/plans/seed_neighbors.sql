-- Direct neighbours of each watched parent over any coded relation, with the codes.
WITH rel AS (
  SELECT src, dst, rel FROM relations WHERE src IS NOT NULL AND dst IS NOT NULL AND rel IS NOT NULL
), seeds AS (
  SELECT DISTINCT parent_id AS seed FROM group_parents
), both_ways AS (
  SELECT src AS seed, dst AS id, rel FROM rel UNION ALL SELECT dst, src, rel FROM rel
)
SELECT b.seed, b.id, list_sort(list_distinct(list(b.rel))) AS rel_codes
FROM both_ways b JOIN seeds s ON s.seed = b.seed GROUP BY b.seed, b.id
