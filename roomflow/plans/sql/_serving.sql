serving AS (
  SELECT * EXCLUDE (rn), CAST(NULL AS SMALLINT) AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY room_id
      ORDER BY platform NULLS FIRST, service_type NULLS FIRST, title NULLS FIRST, floor NULLS FIRST,
               area NULLS FIRST, deposit NULLS FIRST, rent NULLS FIRST, maintenance_fee NULLS FIRST,
               address NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, direction NULLS FIRST,
               registration_number NULLS FIRST, agency_name NULLS FIRST, agent_name NULLS FIRST,
               subway_count NULLS FIRST, nearest_subway_distance NULLS FIRST, store_count NULLS FIRST,
               nearest_store_distance NULLS FIRST, cafe_count NULLS FIRST, nearest_cafe_distance NULLS FIRST,
               market_count NULLS FIRST, nearest_market_distance NULLS FIRST, restaurant_count NULLS FIRST,
               nearest_restaurant_distance NULLS FIRST, hospital_count NULLS FIRST,
               nearest_hospital_distance NULLS FIRST, property_link NULLS FIRST, image_link NULLS FIRST) AS rn
    FROM merged) t WHERE rn = 1)
