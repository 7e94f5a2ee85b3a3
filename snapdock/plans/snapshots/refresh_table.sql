-- What the stock table holds after each logged attempt.
WITH attempts AS (
    SELECT snapshot_id, complete,
           max(CASE WHEN complete THEN snapshot_id END) OVER (ORDER BY snapshot_id) AS held_snapshot_id
    FROM snapshot_log
)
SELECT a.snapshot_id, CASE WHEN complete THEN 'replaced' ELSE 'kept' END AS outcome, held_snapshot_id,
       count(s.snapshot_id) AS n_rows, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM attempts a LEFT JOIN stock_snapshots s ON s.snapshot_id = held_snapshot_id
GROUP BY a.snapshot_id, complete, held_snapshot_id
