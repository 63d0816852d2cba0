-- uses: merged, points, searched
SELECT * EXCLUDE (points) FROM searched
