-- uses: merged
WITH near AS (
  SELECT p.poi_id, m.room_id, m.deposit / 240.0 + m.rent AS cost, m.deposit::HUGEINT + 240 * m.rent::HUGEINT AS total
  FROM places p JOIN merged m ON 2 * 6371000.0 * asin(sqrt(
    pow(sin(radians(p.latitude - m.latitude) / 2), 2) + cos(radians(m.latitude)) * cos(radians(p.latitude))
    * pow(sin(radians(p.longitude - m.longitude) / 2), 2))) <= 1058
  WHERE p.kind = 'subway'),
cheapest AS (
  SELECT poi_id, room_id FROM near WHERE total IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY poi_id ORDER BY total, room_id) = 1)
SELECT p.poi_id, p.place_name, count(n.room_id) AS rooms, median(n.cost)::DOUBLE AS median_cost,
       any_value(c.room_id) AS cheapest_room
FROM places p LEFT JOIN near n USING (poi_id) LEFT JOIN cheapest c USING (poi_id)
WHERE p.kind = 'subway' AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
GROUP BY p.poi_id, p.place_name
