WITH good AS (
  SELECT DISTINCT change_id, src, dst, op, weight, changed_at AT TIME ZONE 'UTC' AS changed_at FROM stake_changes
  WHERE op = 'D' OR (op = 'U' AND weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0)),
timed AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY src, dst ORDER BY changed_at, change_id) AS valid_to FROM good),
first AS (
  SELECT src, dst, min(changed_at) AS valid_to FROM good GROUP BY src, dst)
SELECT s.src, s.dst, s.weight, NULL::TIMESTAMP AS valid_from, first.valid_to
FROM stakes s LEFT JOIN first USING (src, dst)
UNION ALL
SELECT src, dst, weight, changed_at, valid_to FROM timed
WHERE op = 'U' AND (valid_to IS NULL OR valid_to > changed_at)
