-- Compares all pairs of names; for small registers.
WITH e AS (SELECT string_split(value, chr(1)) AS f FROM enterprise_dump),
i AS (SELECT string_split(value, chr(1)) AS f FROM investment_dump),
c AS (
  SELECT DISTINCT trim(regexp_replace(lower(f[3]), '\s+', ' ', 'g')) AS name, f[2] AS company_key
  FROM e WHERE len(f) >= 2 AND f[2] <> ''),
o AS (
  SELECT trim(regexp_replace(lower(f[5]), '\s+', ' ', 'g')) AS name, count(*) AS n_lines
  FROM i
  WHERE len(f) >= 6 AND f[2] <> '' AND f[6] NOT IN ('20', '21', '22', '30', '35', '36', '77')
    AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(f[3] AS DOUBLE)) AND TRY_CAST(f[3] AS DOUBLE) >= 0
  GROUP BY 1),
d AS (
  SELECT o.name, c.company_key, levenshtein(o.name, c.name) AS distance
  FROM o JOIN c ON abs(length(o.name) - length(c.name)) * 10 <= greatest(length(o.name), length(c.name))
  WHERE o.name <> '' AND c.name <> ''
    AND levenshtein(o.name, c.name) * 10 <= greatest(length(o.name), length(c.name))),
b AS (
  SELECT name, min(distance) AS distance FROM d GROUP BY name),
m AS (
  SELECT name, distance, count(DISTINCT company_key) AS n, min(company_key) AS company_key
  FROM d JOIN b USING (name, distance) GROUP BY ALL)
SELECT o.name AS investor_name, n_lines, distance::INT AS distance, coalesce(n, 0) AS n_companies,
       CASE WHEN n = 1 THEN company_key END AS company_key
FROM o LEFT JOIN m USING (name) WHERE o.name <> ''
