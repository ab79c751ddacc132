-- Companies whose largest holder includes a natural person.
WITH kinds AS (
  SELECT id,
         CASE WHEN bool_or(type_code = 100) THEN 'company'
              WHEN bool_or(type_code = 101) THEN 'person'
              WHEN bool_or(type_code = 102) THEN 'other'
              ELSE 'unknown' END AS kind
  FROM nodes GROUP BY id
), into_companies AS (
  SELECT s.src, s.dst, s.weight FROM stakes s JOIN kinds k ON k.id = s.dst AND k.kind = 'company'
  WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0
), top AS (
  SELECT i.*, coalesce(k.kind, 'unknown') AS src_kind FROM into_companies i LEFT JOIN kinds k ON k.id = i.src
  QUALIFY weight = max(weight) OVER (PARTITION BY dst)
)
SELECT dst AS company_id, min(src) FILTER (WHERE src_kind = 'person') AS person_id, max(weight) AS weight,
       count(DISTINCT src) > 1 AS shared
FROM top GROUP BY dst HAVING count(*) FILTER (WHERE src_kind = 'person') > 0
