-- uses: fresh, live
SELECT f.*, f.room_id NOT IN (SELECT room_id FROM stored_rooms) AS is_new
FROM fresh_open f WHERE f.room_id IN (SELECT room_id FROM live)
