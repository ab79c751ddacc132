-- Per held vertex its largest corporate holder, holder count and tie flag.
WITH kinds AS (
  SELECT id,
         CASE WHEN bool_or(type_code = 100) THEN 'company'
              WHEN bool_or(type_code = 101) THEN 'person'
              WHEN bool_or(type_code = 102) THEN 'other'
              ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id
),
pairs AS (
  SELECT s.dst, s.src, max(s.weight) AS pw FROM stakes s JOIN kinds k ON k.id = s.src AND k.kind = 'company'
  WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0 GROUP BY s.dst, s.src
), top AS (
  SELECT dst, max(pw) AS top, count(*) AS n FROM pairs GROUP BY dst
)
SELECT p.dst AS company_id, min(p.src) AS holder_id, t.top AS weight, t.n AS n_corporate_holders, count(*) > 1 AS tied
FROM pairs p JOIN top t ON p.dst = t.dst AND p.pw = t.top
GROUP BY p.dst, t.top, t.n
