-- Edge ends missing from nodes, with the rows of each table that use them.
WITH s AS (
  SELECT id, count(*) AS n FROM (SELECT src AS id FROM stakes UNION ALL SELECT dst FROM stakes WHERE dst <> src) GROUP BY id
), r AS (
  SELECT id, count(*) AS n FROM (SELECT src AS id FROM relations UNION ALL SELECT dst FROM relations WHERE dst <> src) GROUP BY id
)
SELECT coalesce(s.id, r.id) AS id, coalesce(s.n, 0) AS n_stake_rows, coalesce(r.n, 0) AS n_relation_rows
FROM s FULL OUTER JOIN r ON s.id = r.id
WHERE coalesce(s.id, r.id) NOT IN (SELECT id FROM nodes)
