WITH a AS (
  SELECT DISTINCT room_id, latitude, longitude, round(area * 100)::BIGINT AS area, 240 * rent + deposit AS price,
         regexp_replace(CASE floor WHEN '옥탑방' THEN '옥탑' ELSE floor END, '층$', '') AS floor
  FROM stored_rooms),
b AS (
  SELECT DISTINCT room_id, latitude, longitude, round(area * 100)::BIGINT AS area, 240 * rent + deposit AS price,
         regexp_replace(CASE floor WHEN '옥탑방' THEN '옥탑' ELSE floor END, '층$', '') AS floor
  FROM feed_b_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM feed_b_snapshots)),
pairs AS (
  SELECT a.room_id AS room_id_a, b.room_id AS room_id_b,
         2 * 6371000.0 * asin(sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))) AS distance
  FROM a JOIN b ON a.floor = b.floor AND abs(a.area - b.area) <= 100
    AND 100 * abs(a.price - b.price) <= 5 * a.price)
SELECT room_id_a, room_id_b, min(distance) AS distance FROM pairs WHERE distance <= 200 GROUP BY ALL
