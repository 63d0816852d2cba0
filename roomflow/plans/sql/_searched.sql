searched AS (
  SELECT * FROM pointed
  WHERE contains(address, '관악구') AND area BETWEEN 16 AND 40 AND deposit <= 1000 AND rent <= 60
    AND subway_count > 0 AND store_count > 0
    AND (floor IS NULL OR NOT (contains(floor, '옥탑') OR contains(floor, '반지'))))
