-- uses: merged
SELECT room_id, platform, CAST(deposit AS DOUBLE) / 240 + CAST(rent AS DOUBLE) AS monthly_cost FROM merged
