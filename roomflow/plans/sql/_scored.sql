scored_base AS (
  SELECT *, CAST(deposit AS DOUBLE) / 240 + CAST(rent AS DOUBLE) AS monthly_cost,
         deposit + 240 * rent AS price_key
  FROM searched WHERE deposit IS NOT NULL AND rent IS NOT NULL),
scored AS (
  SELECT *, rank() OVER (ORDER BY price_key DESC) AS price_score,
         rank() OVER (ORDER BY points ASC) AS amenity_score
  FROM scored_base)
