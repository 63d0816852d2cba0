WITH days AS (SELECT DISTINCT snapshot_date FROM feed_b_snapshots),
nxt AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS label_date FROM days)
SELECT s.room_id, s.floor, s.area, s.deposit, s.rent, s.maintenance_fee, s.address,
       CAST(NULL AS VARCHAR) AS direction,
       s.subway_count, s.store_count, s.cafe_count, s.market_count, s.restaurant_count, s.hospital_count,
       CAST(0 AS SMALLINT) AS status, n.label_date
FROM feed_b_snapshots s JOIN nxt n ON s.snapshot_date = n.snapshot_date
WHERE n.label_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM feed_b_snapshots t WHERE t.snapshot_date = n.label_date AND t.room_id = s.room_id)
