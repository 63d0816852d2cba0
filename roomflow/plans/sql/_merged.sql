feed_a AS (
  SELECT room_id, platform, service_type, title, floor, area, deposit, rent, maintenance_fee,
         address, latitude, longitude,
         CASE direction WHEN 'N' THEN '북' WHEN 'S' THEN '남' WHEN 'E' THEN '동' WHEN 'W' THEN '서'
           WHEN 'SE' THEN '남동' WHEN 'SW' THEN '남서' WHEN 'NE' THEN '북동' WHEN 'NW' THEN '북서' END AS direction,
         registration_number, agency_name, agent_name,
         subway_count, nearest_subway_distance, store_count, nearest_store_distance,
         cafe_count, nearest_cafe_distance, market_count, nearest_market_distance,
         restaurant_count, nearest_restaurant_distance, hospital_count, nearest_hospital_distance,
         property_link, image_link
  FROM stored_rooms),
feed_b AS (
  SELECT room_id, platform, service_type, title, floor, area, deposit, rent, maintenance_fee,
         address, latitude, longitude, direction, registration_number, agency_name, agent_name,
         subway_count, nearest_subway_distance, store_count, nearest_store_distance,
         cafe_count, nearest_cafe_distance, market_count, nearest_market_distance,
         restaurant_count, nearest_restaurant_distance, hospital_count, nearest_hospital_distance,
         property_link, image_link
  FROM feed_b_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM feed_b_snapshots)),
unioned AS (SELECT * FROM feed_a UNION ALL SELECT * FROM feed_b),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY address, floor, deposit, rent, maintenance_fee
    ORDER BY room_id NULLS FIRST, platform NULLS FIRST, service_type NULLS FIRST, title NULLS FIRST,
             area NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, direction NULLS FIRST,
             registration_number NULLS FIRST, agency_name NULLS FIRST, agent_name NULLS FIRST,
             subway_count NULLS FIRST, nearest_subway_distance NULLS FIRST, store_count NULLS FIRST,
             nearest_store_distance NULLS FIRST, cafe_count NULLS FIRST, nearest_cafe_distance NULLS FIRST,
             market_count NULLS FIRST, nearest_market_distance NULLS FIRST, restaurant_count NULLS FIRST,
             nearest_restaurant_distance NULLS FIRST, hospital_count NULLS FIRST,
             nearest_hospital_distance NULLS FIRST, property_link NULLS FIRST, image_link NULLS FIRST) AS rn
  FROM unioned),
merged AS (
  SELECT room_id, platform, service_type,
         replace(replace(title, ',', '.'), chr(10), '. ') AS title,
         floor, area, deposit, rent, maintenance_fee,
         replace(address, ',', ' ') AS address, latitude, longitude,
         CASE WHEN direction IN ('북', '남', '동', '서', '남동', '남서', '북동', '북서') THEN direction
              WHEN direction IS NULL THEN NULL ELSE '' END AS direction,
         registration_number, agency_name, agent_name,
         subway_count, nearest_subway_distance, store_count, nearest_store_distance,
         cafe_count, nearest_cafe_distance, market_count, nearest_market_distance,
         restaurant_count, nearest_restaurant_distance, hospital_count, nearest_hospital_distance,
         property_link, image_link
  FROM ranked WHERE rn = 1)
