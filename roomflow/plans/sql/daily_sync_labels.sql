-- uses: live
SELECT room_id, floor, area, deposit, rent, maintenance_fee, address, CAST(NULL AS VARCHAR) AS direction,
       subway_count, store_count, cafe_count, market_count, restaurant_count, hospital_count,
       CAST(0 AS SMALLINT) AS status
FROM stored_rooms WHERE room_id NOT IN (SELECT room_id FROM live)
UNION ALL
SELECT room_id, floor, area, deposit, rent, maintenance_fee, address, direction,
       subway_count, store_count, cafe_count, market_count, restaurant_count, hospital_count,
       CAST(1 AS SMALLINT) AS status
FROM stored_rooms s
WHERE room_id IN (SELECT room_id FROM live)
  AND update_at < TIMESTAMP '2026-12-05 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM sold_status l WHERE l.room_id = s.room_id)
