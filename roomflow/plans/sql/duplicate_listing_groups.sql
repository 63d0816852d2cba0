-- uses: merged
SELECT address, floor, deposit, rent, maintenance_fee,
       arg_min(room_id, room_id || chr(1) || platform) AS kept_room_id,
       count(*) AS rows, count(DISTINCT platform) AS platforms
FROM unioned GROUP BY address, floor, deposit, rent, maintenance_fee HAVING count(*) > 1
