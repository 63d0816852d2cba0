fresh_fac AS (
  SELECT f.room_id, f.platform, f.service_type, f.title, f.floor, f.area, f.deposit, f.rent,
         f.maintenance_fee, f.address, f.latitude, f.longitude, f.direction, f.registration_number,
         f.agency_name, f.agent_name,
         coalesce(fa.subway_count, 0) AS subway_count, fa.nearest_subway_distance,
         coalesce(fa.store_count, 0) AS store_count, fa.nearest_store_distance,
         coalesce(fa.cafe_count, 0) AS cafe_count, fa.nearest_cafe_distance,
         coalesce(fa.market_count, 0) AS market_count, fa.nearest_market_distance,
         coalesce(fa.restaurant_count, 0) AS restaurant_count, fa.nearest_restaurant_distance,
         coalesce(fa.hospital_count, 0) AS hospital_count, fa.nearest_hospital_distance,
         f.property_link, f.image_link, f.room_type, f.description, f.update_at
  FROM fresh_open f LEFT JOIN fac fa ON f.latitude = fa.latitude AND f.longitude = fa.longitude
  WHERE f.room_id IN (SELECT room_id FROM live))
