-- uses: all_snapshots, clean
WITH days AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number
  FROM (SELECT DISTINCT snapshot_date FROM feed_b_snapshots)),
costs AS (
  SELECT district, room_id, number, min(deposit::HUGEINT + 240 * rent::HUGEINT) AS cost
  FROM districted JOIN days USING (snapshot_date)
  WHERE district <> '기타' AND deposit IS NOT NULL AND rent IS NOT NULL
  GROUP BY district, room_id, number),
moves AS (
  SELECT a.district, a.number, count(*) AS matched, sum(a.cost)::DOUBLE AS now, sum(b.cost)::DOUBLE AS before
  FROM costs a JOIN costs b ON a.district = b.district AND a.room_id = b.room_id AND a.number = b.number + 1
  GROUP BY a.district, a.number)
SELECT d.district, days.snapshot_date, coalesce(m.matched, 0) AS matched,
       100 * product(CASE WHEN m.before <> 0 THEN m.now / m.before ELSE 1 END)
         OVER (PARTITION BY d.district ORDER BY days.number) AS rent_index
FROM (SELECT DISTINCT district FROM costs) d CROSS JOIN days
LEFT JOIN moves m ON m.district = d.district AND m.number = days.number
