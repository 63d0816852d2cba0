SELECT * FROM feed_b_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM feed_b_snapshots)
