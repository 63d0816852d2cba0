positions AS (SELECT latitude, longitude FROM stored_rooms)
