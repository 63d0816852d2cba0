-- uses: days
SELECT room_id, floor, area, deposit, rent, maintenance_fee, address, CAST(NULL AS VARCHAR) AS direction,
       subway_count, store_count, cafe_count, market_count, restaurant_count, hospital_count,
       CAST(0 AS SMALLINT) AS status
FROM feed_b_snapshots y
WHERE snapshot_date = (SELECT d FROM yesterday)
  AND room_id NOT IN (SELECT room_id FROM feed_b_snapshots WHERE snapshot_date = (SELECT d FROM today))
