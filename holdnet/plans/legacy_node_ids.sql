-- Original numeric ids of company keys and their representatives, with collisions.
WITH ent AS (
  SELECT value, string_split(value, chr(1)) AS f FROM enterprise_dump
), good_ent AS (
  SELECT value, f, f[2] AS company_key FROM ent WHERE len(f) >= 2 AND f[2] <> ''
), ids AS (
  SELECT DISTINCT company_key, CAST(right('111111111111111111' || array_to_string(list_transform(string_split(company_key, ''), lambda c: CAST(unicode(c) AS VARCHAR)), ''), 18) AS BIGINT) AS legacy_id, CAST(right('111111111111111111' || array_to_string(list_transform(string_split(company_key || '1', ''), lambda c: CAST(unicode(c) AS VARCHAR)), ''), 18) AS BIGINT) AS rep_legacy_id
  FROM good_ent
), claims AS (
  SELECT legacy_id AS lid, company_key FROM ids UNION ALL SELECT rep_legacy_id, company_key FROM ids
), holders AS (
  SELECT lid, count(DISTINCT company_key) AS n FROM claims GROUP BY lid
)
SELECT i.company_key, i.legacy_id, i.rep_legacy_id, h.n > 1 AS collides
FROM ids i JOIN holders h ON h.lid = i.legacy_id
