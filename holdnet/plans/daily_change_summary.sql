-- Per UTC day: good upserts, deletes, bad rows and the largest delay in seconds.
WITH u AS (SELECT DISTINCT ON (change_id) * FROM stake_changes),
t AS (SELECT *, coalesce((op = 'D' OR (op = 'U' AND weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0)), FALSE) AS good FROM u)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day,
       count(*) FILTER (WHERE good AND op = 'U') AS n_upserts,
       count(*) FILTER (WHERE good AND op = 'D') AS n_deletes,
       count(*) FILTER (WHERE NOT good) AS n_bad,
       max(CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM t GROUP BY day
