-- The rows of the newest complete snapshot.
SELECT * FROM posting_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM snapshot_log WHERE complete)
