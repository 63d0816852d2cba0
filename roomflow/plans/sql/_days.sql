today AS (SELECT max(snapshot_date) AS d FROM feed_b_snapshots),
yesterday AS (SELECT max(snapshot_date) AS d FROM feed_b_snapshots WHERE snapshot_date < (SELECT d FROM today))
