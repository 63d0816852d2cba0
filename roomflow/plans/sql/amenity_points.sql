-- uses: merged, points
SELECT room_id, platform, points FROM pointed
