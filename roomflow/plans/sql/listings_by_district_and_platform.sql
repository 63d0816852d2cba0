-- uses: merged, clean
SELECT d.district, d.platform, CAST(count(*) AS INTEGER) AS property_count, avg(d.rent) AS avg_rent
FROM districted d WHERE d.district <> '기타'
GROUP BY d.district, d.platform
