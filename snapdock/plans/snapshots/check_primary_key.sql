-- The null and repeated posting keys of every snapshot.
SELECT snapshot_id, document_id, line_no,
       CASE WHEN document_id IS NULL OR line_no IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
       count(*) AS n_rows, count(DISTINCT row(account_id, posted_on, amount, currency, stage, memo)) AS n_variants
FROM posting_snapshots
GROUP BY snapshot_id, document_id, line_no
HAVING problem = 'null_key' OR count(*) > 1
