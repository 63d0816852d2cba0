-- uses: positions_stored, facilities
WITH keys AS (SELECT DISTINCT room_id, latitude, longitude FROM stored_rooms
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT k.room_id, k.latitude, k.longitude,
       f.subway_count, f.nearest_subway_distance, f.store_count, f.nearest_store_distance,
       f.cafe_count, f.nearest_cafe_distance, f.market_count, f.nearest_market_distance,
       f.restaurant_count, f.nearest_restaurant_distance, f.hospital_count, f.nearest_hospital_distance
FROM keys k JOIN fac f ON k.latitude = f.latitude AND k.longitude = f.longitude
