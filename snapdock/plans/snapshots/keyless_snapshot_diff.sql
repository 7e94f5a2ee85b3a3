-- The stock rows whose number of copies differs from the complete snapshot before.
WITH calendar AS (
    SELECT snapshot_id, taken_at,
           lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id,
           lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
    FROM snapshot_log WHERE complete
)
SELECT c.snapshot_id, site_code, bin_code, shelf_no, article_code, lot_code, quantity, counted_on,
       count(*) FILTER (s.snapshot_id = previous_id) AS n_before,
       count(*) FILTER (s.snapshot_id = c.snapshot_id) AS n_after
FROM calendar c JOIN stock_snapshots s ON s.snapshot_id IN (c.snapshot_id, previous_id)
WHERE previous_id IS NOT NULL
GROUP BY ALL
HAVING n_before <> n_after
