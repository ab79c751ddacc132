-- Pairs holding valid stakes in each other, largest stake each way.
WITH p AS (
  SELECT src, dst, max(weight) AS w FROM stakes WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0 AND src <> dst GROUP BY src, dst
)
SELECT a.src AS a, a.dst AS b, a.w AS a_to_b, b.w AS b_to_a
FROM p a JOIN p b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
