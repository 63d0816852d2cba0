-- uses: merged, points, searched, scored
SELECT CAST(row_number() OVER (ORDER BY 3 * price_score + 2 * amenity_score DESC, room_id, platform) AS INTEGER) AS position,
       room_id, platform, 3 * price_score + 2 * amenity_score AS score, monthly_cost, points, title, address
FROM scored
ORDER BY position LIMIT 20
