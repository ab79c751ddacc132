-- Stakes after the winning good change of each pair.
WITH u AS (SELECT DISTINCT ON (change_id) * FROM stake_changes),
win AS (
  SELECT * FROM u WHERE (op = 'D' OR (op = 'U' AND weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0))
  QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT s.src, s.dst, s.weight FROM stakes s
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.src = s.src AND w.dst = s.dst)
UNION ALL
SELECT src, dst, weight FROM win WHERE op = 'U'
