-- uses: fresh, live, positions_fresh, facilities, fresh_with_facilities, kept_facilities
SELECT f.room_id, f.platform, f.service_type, f.title, f.floor, f.area, f.deposit, f.rent,
       f.maintenance_fee, f.address, f.latitude, f.longitude, f.direction, f.registration_number,
       f.agency_name, f.agent_name,
       k.subway_count, k.nearest_subway_distance, k.store_count, k.nearest_store_distance,
       k.cafe_count, k.nearest_cafe_distance, k.market_count, k.nearest_market_distance,
       k.restaurant_count, k.nearest_restaurant_distance, k.hospital_count, k.nearest_hospital_distance,
       f.property_link, f.image_link, f.room_type, f.description, f.update_at
FROM fresh_open f JOIN kept_fac k ON f.room_id = k.room_id
WHERE f.room_id IN (SELECT room_id FROM live)
UNION ALL
SELECT * FROM fresh_fac WHERE room_id NOT IN (SELECT room_id FROM stored_rooms)
