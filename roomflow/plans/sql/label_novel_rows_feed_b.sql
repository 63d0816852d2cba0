-- uses: days
WITH t_rows AS (SELECT * FROM feed_b_snapshots WHERE snapshot_date = (SELECT d FROM today)),
y_rows AS (SELECT * FROM feed_b_snapshots WHERE snapshot_date = (SELECT d FROM yesterday))
SELECT room_id, floor, area, deposit, rent, maintenance_fee, address,
       subway_count, store_count, cafe_count, market_count, restaurant_count, hospital_count,
       CAST(0 AS SMALLINT) AS status
FROM t_rows t
WHERE NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.room_id IS NOT DISTINCT FROM t.room_id)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.platform IS NOT DISTINCT FROM t.platform)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.service_type IS NOT DISTINCT FROM t.service_type)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.title IS NOT DISTINCT FROM t.title)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.floor IS NOT DISTINCT FROM t.floor)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.area IS NOT DISTINCT FROM t.area)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.deposit IS NOT DISTINCT FROM t.deposit)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.rent IS NOT DISTINCT FROM t.rent)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.maintenance_fee IS NOT DISTINCT FROM t.maintenance_fee)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.address IS NOT DISTINCT FROM t.address)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.latitude IS NOT DISTINCT FROM t.latitude)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.longitude IS NOT DISTINCT FROM t.longitude)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.direction IS NOT DISTINCT FROM t.direction)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.registration_number IS NOT DISTINCT FROM t.registration_number)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.agency_name IS NOT DISTINCT FROM t.agency_name)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.agent_name IS NOT DISTINCT FROM t.agent_name)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.subway_count IS NOT DISTINCT FROM t.subway_count)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.nearest_subway_distance IS NOT DISTINCT FROM t.nearest_subway_distance)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.store_count IS NOT DISTINCT FROM t.store_count)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.nearest_store_distance IS NOT DISTINCT FROM t.nearest_store_distance)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.cafe_count IS NOT DISTINCT FROM t.cafe_count)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.nearest_cafe_distance IS NOT DISTINCT FROM t.nearest_cafe_distance)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.market_count IS NOT DISTINCT FROM t.market_count)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.nearest_market_distance IS NOT DISTINCT FROM t.nearest_market_distance)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.restaurant_count IS NOT DISTINCT FROM t.restaurant_count)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.nearest_restaurant_distance IS NOT DISTINCT FROM t.nearest_restaurant_distance)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.hospital_count IS NOT DISTINCT FROM t.hospital_count)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.nearest_hospital_distance IS NOT DISTINCT FROM t.nearest_hospital_distance)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.property_link IS NOT DISTINCT FROM t.property_link)
   OR NOT EXISTS (SELECT 1 FROM y_rows y WHERE y.image_link IS NOT DISTINCT FROM t.image_link)
