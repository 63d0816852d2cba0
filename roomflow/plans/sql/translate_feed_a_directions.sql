SELECT room_id, direction,
       CASE direction WHEN 'N' THEN '북' WHEN 'S' THEN '남' WHEN 'E' THEN '동' WHEN 'W' THEN '서'
         WHEN 'SE' THEN '남동' WHEN 'SW' THEN '남서' WHEN 'NE' THEN '북동' WHEN 'NW' THEN '북서' END AS direction_ko
FROM stored_rooms
