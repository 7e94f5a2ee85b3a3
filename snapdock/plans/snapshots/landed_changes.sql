WITH landed AS (
    SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id DESC) AS age FROM snapshot_log WHERE complete
), keyed AS (
    SELECT age, document_id, line_no, struct_pack(account_id, posted_on, amount, currency, stage, memo) AS content
    FROM posting_snapshots JOIN landed USING (snapshot_id)
    WHERE age <= 2 AND document_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY age, document_id, line_no ORDER BY row_id DESC) = 1
)
SELECT document_id, line_no,
       CASE WHEN earlier.age IS NULL THEN 'insert' WHEN later.age IS NULL THEN 'delete' ELSE 'update' END AS change,
       unnest(coalesce(later.content, earlier.content))
FROM (SELECT * FROM keyed WHERE age = 2) earlier
FULL JOIN (SELECT * FROM keyed WHERE age = 1) later USING (document_id, line_no)
WHERE earlier.content IS DISTINCT FROM later.content
