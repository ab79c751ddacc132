-- Officers of each watched parent and its subsidiaries, with roles and companies.
WITH RECURSIVE rel AS (
  SELECT src, dst, rel FROM relations WHERE src IS NOT NULL AND dst IS NOT NULL AND rel IS NOT NULL
), ctl AS (
  SELECT DISTINCT src, dst FROM rel WHERE rel = 100
), parents AS (
  SELECT DISTINCT parent_id FROM group_parents
), down(parent_id, id) AS (
  SELECT p.parent_id, c.dst FROM parents p JOIN ctl c ON c.src = p.parent_id
  UNION
  SELECT d.parent_id, c.dst FROM down d JOIN ctl c ON c.src = d.id
), up(parent_id, id) AS (
  SELECT p.parent_id, c.src FROM parents p JOIN ctl c ON c.dst = p.parent_id
  UNION
  SELECT u.parent_id, c.src FROM up u JOIN ctl c ON c.dst = u.id
), grp AS (
  SELECT parent_id, parent_id AS company_id FROM parents UNION SELECT parent_id, id FROM down
), officer_rows AS (
  SELECT g.parent_id, r.src AS officer_id, r.dst AS company_id, r.rel
  FROM rel r JOIN grp g ON g.company_id = r.dst WHERE r.rel IN (101, 102)
), officers AS (
  SELECT DISTINCT parent_id, officer_id AS person_id FROM officer_rows
), ucs AS (
  SELECT DISTINCT parent_id, id AS person_id FROM up
  WHERE id <> parent_id AND id NOT IN (SELECT dst FROM ctl)
), keys AS (
  SELECT parent_id, person_id FROM ucs UNION SELECT parent_id, person_id FROM officers
)
SELECT parent_id, officer_id, list_sort(list_distinct(list(rel))) AS roles, count(DISTINCT company_id) AS n_companies
FROM officer_rows GROUP BY parent_id, officer_id
