-- uses: live
SELECT * FROM stored_rooms WHERE room_id IN (SELECT room_id FROM live)
