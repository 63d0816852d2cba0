positions AS (SELECT latitude, longitude FROM fresh_open WHERE room_id IN (SELECT room_id FROM live))
