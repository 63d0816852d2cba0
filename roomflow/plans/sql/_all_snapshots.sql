merged AS (SELECT * FROM feed_b_snapshots)
