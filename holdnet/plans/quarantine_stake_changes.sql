-- Bad change rows once per change id, with the reason.
WITH u AS (SELECT DISTINCT ON (change_id) * FROM stake_changes)
SELECT change_id, op, CASE WHEN op IS NULL OR op NOT IN ('U', 'D') THEN 'bad_op' ELSE 'bad_weight' END AS reason
FROM u WHERE NOT coalesce((op = 'D' OR (op = 'U' AND weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0)), FALSE)
