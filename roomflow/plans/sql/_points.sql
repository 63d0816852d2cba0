pointed AS (
  SELECT *, CAST(
      (CASE WHEN market_count >= 1 THEN 3 ELSE 0 END)
    + (CASE WHEN subway_count >= 1 THEN 3 ELSE 0 END)
    + (CASE WHEN restaurant_count BETWEEN 1 AND 5 THEN 1 WHEN restaurant_count BETWEEN 6 AND 15 THEN 2
            WHEN restaurant_count >= 16 THEN 3 ELSE 0 END)
    + (CASE WHEN nearest_store_distance BETWEEN 0 AND 100 THEN 3 WHEN nearest_store_distance BETWEEN 101 AND 300 THEN 2
            WHEN nearest_store_distance BETWEEN 301 AND 500 THEN 1 ELSE 0 END)
    + (CASE WHEN nearest_cafe_distance BETWEEN 0 AND 100 THEN 3 WHEN nearest_cafe_distance BETWEEN 101 AND 300 THEN 2
            WHEN nearest_cafe_distance BETWEEN 301 AND 500 THEN 1 ELSE 0 END)
    + (CASE WHEN hospital_count BETWEEN 1 AND 8 THEN 1 WHEN hospital_count BETWEEN 9 AND 19 THEN 2
            WHEN hospital_count >= 20 THEN 3 ELSE 0 END)
    + (CASE WHEN contains(direction, '남') THEN 3 WHEN contains(direction, '서') OR contains(direction, '북') THEN -3 ELSE 0 END)
    AS INTEGER) AS points
  FROM merged)
