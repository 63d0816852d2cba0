-- uses: live
WITH existing AS (SELECT DISTINCT room_id FROM stored_rooms)
SELECT (SELECT count(*) FROM live) AS live_ids,
       (SELECT count(*) FROM existing) AS existing_ids,
       (SELECT count(*) FROM live WHERE room_id NOT IN (SELECT room_id FROM existing)) AS added_ids,
       (SELECT count(*) FROM existing WHERE room_id NOT IN (SELECT room_id FROM live)) AS removed_ids
