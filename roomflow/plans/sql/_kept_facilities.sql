kept_fac AS (
  SELECT * FROM (
    SELECT room_id, subway_count, nearest_subway_distance, store_count, nearest_store_distance,
           cafe_count, nearest_cafe_distance, market_count, nearest_market_distance,
           restaurant_count, nearest_restaurant_distance, hospital_count, nearest_hospital_distance,
           row_number() OVER (PARTITION BY room_id ORDER BY update_at DESC NULLS LAST,
             subway_count DESC NULLS LAST, nearest_subway_distance DESC NULLS LAST,
             store_count DESC NULLS LAST, nearest_store_distance DESC NULLS LAST,
             cafe_count DESC NULLS LAST, nearest_cafe_distance DESC NULLS LAST,
             market_count DESC NULLS LAST, nearest_market_distance DESC NULLS LAST,
             restaurant_count DESC NULLS LAST, nearest_restaurant_distance DESC NULLS LAST,
             hospital_count DESC NULLS LAST, nearest_hospital_distance DESC NULLS LAST) AS rn
    FROM stored_rooms) t WHERE rn = 1)
