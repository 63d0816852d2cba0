WITH days AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number
  FROM (SELECT DISTINCT snapshot_date FROM feed_b_snapshots)),
seen AS (SELECT DISTINCT room_id, snapshot_date, number FROM feed_b_snapshots JOIN days USING (snapshot_date)),
runs AS (SELECT *, number - row_number() OVER (PARTITION BY room_id ORDER BY number) AS run FROM seen)
SELECT room_id, (row_number() OVER (PARTITION BY room_id ORDER BY min(number)))::INTEGER AS spell,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*)::INTEGER AS snapshots,
       min(number) = 1 AS from_start, max(number) < (SELECT max(number) FROM days) AS ended
FROM runs GROUP BY room_id, run
