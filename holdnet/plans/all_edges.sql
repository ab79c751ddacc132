-- Investment edges with shares and representative edges with code 105.
WITH inv AS (
  SELECT value, string_split(value, chr(1)) AS f FROM investment_dump
), parsed AS (
  SELECT value, f, len(f) AS n, f[2] AS company_key, TRY_CAST(f[3] AS DOUBLE) AS share,
         coalesce(f[6] IN ('20', '21', '22', '30', '35', '36', '77'), FALSE) AS is_person
  FROM inv
), tagged AS (
  SELECT *,
         CASE WHEN n < 6 THEN 'short'
              WHEN f[2] = '' THEN 'no_company'
              WHEN share IS NULL OR isnan(share) OR isinf(share) OR share < 0 THEN 'bad_share'
              WHEN is_person AND coalesce(f[34], '') = '' THEN 'no_person_key' END AS reason
  FROM parsed
), good AS (
  SELECT *,
         CASE WHEN is_person THEN f[34] ELSE md5(coalesce(f[5], '')) || coalesce(f[4], '') END AS investor_key
  FROM tagged WHERE reason IS NULL
), good_inv AS (
  SELECT *, CASE WHEN is_person THEN CAST('0x' || substr(md5('person:' || investor_key), 1, 15) AS BIGINT) ELSE CAST('0x' || substr(md5('org:' || investor_key), 1, 15) AS BIGINT) END AS investor_id,
         CAST('0x' || substr(md5('company:' || company_key), 1, 15) AS BIGINT) AS company_id
  FROM good
), ent AS (
  SELECT value, string_split(value, chr(1)) AS f FROM enterprise_dump
), good_ent AS (
  SELECT value, f, f[2] AS company_key FROM ent WHERE len(f) >= 2 AND f[2] <> ''
), reps AS (
  SELECT CAST('0x' || substr(md5('rep:' || company_key), 1, 15) AS BIGINT) AS src, CAST('0x' || substr(md5('company:' || company_key), 1, 15) AS BIGINT) AS dst FROM good_ent
)
SELECT investor_id AS src, company_id AS dst, share AS weight, CAST(NULL AS INTEGER) AS rel FROM good_inv
UNION ALL
SELECT src, dst, CAST(NULL AS DOUBLE), 105 FROM reps
