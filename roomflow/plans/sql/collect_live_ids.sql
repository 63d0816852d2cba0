-- uses: live
SELECT room_id FROM live
