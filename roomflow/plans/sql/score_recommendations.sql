-- uses: merged, points, searched, scored
SELECT room_id, platform, monthly_cost, points, price_score, amenity_score,
       3 * price_score + 2 * amenity_score AS score
FROM scored
