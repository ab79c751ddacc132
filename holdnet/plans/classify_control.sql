-- Each valid stake marked 100 at its company's largest weight, else 104.
SELECT src, dst, weight,
       CAST(CASE WHEN weight = max(weight) OVER (PARTITION BY dst) THEN 100 ELSE 104 END AS INTEGER) AS rel
FROM stakes WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0
