-- The past months whose count or total moved from one complete snapshot to the next.
WITH calendar AS (
    SELECT snapshot_id, taken_at,
           lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id,
           lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
    FROM snapshot_log WHERE complete
),
postings AS (
    SELECT p.* FROM posting_snapshots p JOIN calendar USING (snapshot_id)
    WHERE document_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, document_id, line_no ORDER BY row_id DESC) = 1
),
steps AS (
    SELECT snapshot_id AS earlier_id, next_id AS later_id,
           date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch_us(taken_at) / 86400000000) AS INTEGER))
               AS open_month
    FROM calendar WHERE next_id IS NOT NULL
)
SELECT later_id AS snapshot_id, CAST(date_trunc('month', posted_on) AS DATE) AS posted_month, currency,
       count(*) FILTER (p.snapshot_id = earlier_id) AS rows_before,
       count(*) FILTER (p.snapshot_id = later_id) AS rows_after,
       CAST(coalesce(sum(amount) FILTER (p.snapshot_id = earlier_id), 0) AS DECIMAL(38,4)) AS amount_before,
       CAST(coalesce(sum(amount) FILTER (p.snapshot_id = later_id), 0) AS DECIMAL(38,4)) AS amount_after
FROM steps JOIN postings p ON p.snapshot_id IN (earlier_id, later_id)
WHERE posted_on < open_month
GROUP BY 1, 2, 3
HAVING rows_before <> rows_after OR amount_before <> amount_after
