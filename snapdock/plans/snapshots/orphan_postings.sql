-- The accounts that postings name but their own snapshot lacks.
WITH calendar AS (SELECT snapshot_id FROM snapshot_log WHERE complete),
present AS (SELECT DISTINCT snapshot_id, account_id FROM account_snapshots JOIN calendar USING (snapshot_id)),
orphans AS (
    SELECT snapshot_id, account_id, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount
    FROM posting_snapshots JOIN calendar USING (snapshot_id) ANTI JOIN present USING (snapshot_id, account_id)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT o.*,
       (SELECT max(snapshot_id) FROM present
        WHERE account_id = o.account_id AND snapshot_id < o.snapshot_id) AS last_seen_id,
       (SELECT min(snapshot_id) FROM present
        WHERE account_id = o.account_id AND snapshot_id > o.snapshot_id) AS next_seen_id
FROM orphans o
