-- Each current posting with the account values that were known on its booking day.
WITH calendar AS (
    SELECT snapshot_id, DATE '1970-01-01' + CAST(floor(epoch_us(taken_at) / 86400000000) AS INTEGER) AS known_on
    FROM snapshot_log WHERE complete
),
accounts AS (
    SELECT a.* FROM account_snapshots a JOIN calendar USING (snapshot_id)
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, account_id ORDER BY row_id DESC) = 1
),
candidates AS (
    SELECT p.row_id, p.account_id, p.posted_on, a.snapshot_id, name, segment,
           coalesce(known_on <= p.posted_on, false) AS in_time
    FROM posting_snapshots p LEFT JOIN accounts a ON a.account_id = p.account_id
    LEFT JOIN calendar c ON c.snapshot_id = a.snapshot_id
    WHERE p.snapshot_id = (SELECT max(snapshot_id) FROM calendar)
)
SELECT row_id, account_id, posted_on,
       CASE WHEN in_time THEN 'as_of' WHEN snapshot_id IS NOT NULL THEN 'earliest' ELSE 'none' END AS basis,
       snapshot_id AS account_snapshot_id, name, segment
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY in_time DESC, CASE WHEN in_time THEN -snapshot_id ELSE snapshot_id END) = 1
