-- uses: live
WITH existing AS (SELECT DISTINCT room_id FROM stored_rooms)
SELECT room_id, 'added' AS change FROM live WHERE room_id NOT IN (SELECT room_id FROM existing)
UNION ALL
SELECT room_id, 'removed' AS change FROM existing WHERE room_id NOT IN (SELECT room_id FROM live)
