-- uses: live
SELECT room_id, floor, area, deposit, rent, maintenance_fee, address, CAST(NULL AS VARCHAR) AS direction,
       subway_count, store_count, cafe_count, market_count, restaurant_count, hospital_count,
       CAST(0 AS SMALLINT) AS status
FROM stored_rooms WHERE room_id NOT IN (SELECT room_id FROM live)
