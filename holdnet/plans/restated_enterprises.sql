-- Company keys on two or more distinct good register lines.
WITH l AS (
  SELECT DISTINCT value, string_split(value, chr(1)) AS f FROM enterprise_dump
)
SELECT f[2] AS company_key, count(*) AS n_versions FROM l
WHERE len(f) >= 2 AND f[2] <> '' GROUP BY f[2] HAVING count(*) >= 2
