pos AS (
  SELECT DISTINCT latitude, longitude FROM positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
radii AS (
  SELECT * FROM (VALUES ('market', 1712.0), ('store', 629.0), ('subway', 1058.0),
                        ('restaurant', 500.0), ('cafe', 987.0), ('hospital', 946.0)) r(kind, radius)),
pairs AS (
  SELECT p.latitude, p.longitude, pl.kind,
         2 * 6371000.0 * asin(sqrt(
           pow(sin((radians(pl.latitude) - radians(p.latitude)) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(pl.latitude))
             * pow(sin((radians(pl.longitude) - radians(p.longitude)) / 2), 2))) AS d,
         r.radius
  FROM pos p CROSS JOIN places pl JOIN radii r ON pl.kind = r.kind
  WHERE pl.latitude IS NOT NULL AND pl.longitude IS NOT NULL),
fac AS (
  SELECT p.latitude, p.longitude,
    count(*) FILTER (WHERE h.kind = 'subway') AS subway_count,
    CAST(round(min(h.d) FILTER (WHERE h.kind = 'subway')) AS BIGINT) AS nearest_subway_distance,
    count(*) FILTER (WHERE h.kind = 'store') AS store_count,
    CAST(round(min(h.d) FILTER (WHERE h.kind = 'store')) AS BIGINT) AS nearest_store_distance,
    count(*) FILTER (WHERE h.kind = 'cafe') AS cafe_count,
    CAST(round(min(h.d) FILTER (WHERE h.kind = 'cafe')) AS BIGINT) AS nearest_cafe_distance,
    count(*) FILTER (WHERE h.kind = 'market') AS market_count,
    CAST(round(min(h.d) FILTER (WHERE h.kind = 'market')) AS BIGINT) AS nearest_market_distance,
    count(*) FILTER (WHERE h.kind = 'restaurant') AS restaurant_count,
    CAST(round(min(h.d) FILTER (WHERE h.kind = 'restaurant')) AS BIGINT) AS nearest_restaurant_distance,
    count(*) FILTER (WHERE h.kind = 'hospital') AS hospital_count,
    CAST(round(min(h.d) FILTER (WHERE h.kind = 'hospital')) AS BIGINT) AS nearest_hospital_distance
  FROM pos p LEFT JOIN (SELECT * FROM pairs WHERE d <= radius) h
    ON p.latitude = h.latitude AND p.longitude = h.longitude
  GROUP BY p.latitude, p.longitude)
