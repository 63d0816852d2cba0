-- uses: elements, parsed_pages, feed_b_day, facilities
SELECT r.snapshot_date, r.room_id, r.platform, r.service_type, r.title, r.floor, r.area, r.deposit,
       r.rent, r.maintenance_fee, d.address, r.latitude, r.longitude, d.direction,
       d.registration_number, d.agency_name, d.agent_name,
       coalesce(fa.subway_count, 0) AS subway_count, fa.nearest_subway_distance,
       coalesce(fa.store_count, 0) AS store_count, fa.nearest_store_distance,
       coalesce(fa.cafe_count, 0) AS cafe_count, fa.nearest_cafe_distance,
       coalesce(fa.market_count, 0) AS market_count, fa.nearest_market_distance,
       coalesce(fa.restaurant_count, 0) AS restaurant_count, fa.nearest_restaurant_distance,
       coalesce(fa.hospital_count, 0) AS hospital_count, fa.nearest_hospital_distance,
       r.property_link, r.image_link
FROM day_rows r
LEFT JOIN details d ON r.room_id = d.room_id
LEFT JOIN fac fa ON r.latitude = fa.latitude AND r.longitude = fa.longitude
