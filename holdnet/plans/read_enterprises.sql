-- Typed company rows of the usable register lines.
WITH ent AS (
  SELECT value, string_split(value, chr(1)) AS f FROM enterprise_dump
), good_ent AS (
  SELECT value, f, f[2] AS company_key FROM ent WHERE len(f) >= 2 AND f[2] <> ''
)
SELECT company_key, NULLIF(f[3], '') AS name, NULLIF(f[4], '') AS reg_code, NULLIF(f[5], '') AS legal_rep,
       CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[6], '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(f[6], '[0-9]{8}') THEN CAST(try_strptime(f[6], '%Y%m%d') AS DATE)
            WHEN regexp_full_match(f[6], '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(f[6], '%Y/%m/%d') AS DATE)
       END AS est_date,
       NULLIF(f[7], '') AS status,
       CASE WHEN isfinite(TRY_CAST(f[9] AS DOUBLE)) THEN TRY_CAST(f[9] AS DOUBLE) END AS capital,
       NULLIF(f[10], '') AS currency
FROM good_ent
