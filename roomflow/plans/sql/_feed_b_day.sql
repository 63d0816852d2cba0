day_rows AS (
  SELECT * FROM parsed_pages WHERE snapshot_date = DATE '2027-01-05'),
details AS (
  SELECT * FROM (
    SELECT room_id, address, room.direction_str AS direction, agent.reg_id AS registration_number,
           agent.name AS agency_name, agent.facename AS agent_name,
           row_number() OVER (PARTITION BY room_id ORDER BY fetched_at DESC) AS rn
    FROM feed_b_details) t WHERE rn = 1),
positions AS (SELECT latitude, longitude FROM day_rows)
