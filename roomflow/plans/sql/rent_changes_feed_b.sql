WITH days AS (SELECT DISTINCT snapshot_date FROM feed_b_snapshots),
nxt AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS to_date FROM days),
daily AS (
  SELECT room_id, snapshot_date, rent, deposit FROM (
    SELECT room_id, snapshot_date, rent, deposit,
           row_number() OVER (PARTITION BY room_id, snapshot_date ORDER BY rent NULLS FIRST, deposit NULLS FIRST) AS rn
    FROM feed_b_snapshots) t WHERE rn = 1)
SELECT a.room_id, a.snapshot_date AS from_date, n.to_date,
       a.deposit AS old_deposit, b.deposit AS new_deposit, a.rent AS old_rent, b.rent AS new_rent,
       b.rent - a.rent AS rent_change
FROM daily a JOIN nxt n ON a.snapshot_date = n.snapshot_date
JOIN daily b ON b.room_id = a.room_id AND b.snapshot_date = n.to_date
WHERE n.to_date IS NOT NULL
  AND (a.rent IS DISTINCT FROM b.rent OR a.deposit IS DISTINCT FROM b.deposit)
