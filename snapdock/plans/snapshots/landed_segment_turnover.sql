-- The current ledger, totalled by segment, month and currency.
WITH calendar AS (SELECT max(snapshot_id) AS snapshot_id FROM snapshot_log WHERE complete),
accounts AS (
    SELECT a.* FROM account_snapshots a JOIN calendar USING (snapshot_id)
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, account_id ORDER BY row_id DESC) = 1
),
postings AS (
    SELECT p.* FROM posting_snapshots p JOIN calendar USING (snapshot_id)
    WHERE document_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, document_id, line_no ORDER BY row_id DESC) = 1
)
SELECT segment, CAST(date_trunc('month', posted_on) AS DATE) AS posted_month, currency, count(*) AS n_postings,
       count(DISTINCT p.account_id) AS n_accounts, CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount
FROM postings p LEFT JOIN accounts a ON a.account_id = p.account_id
GROUP BY 1, 2, 3
