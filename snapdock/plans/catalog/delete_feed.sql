-- What each source table's newest good metadata claims about deletes. The feed itself is always empty.
WITH metadata AS (
    SELECT DISTINCT fetch_id, connection_id, table_name, requested_at,
           CASE WHEN http_status < 400 AND json_valid(body)
                THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS document
    FROM metadata_responses
)
SELECT connection_id, table_name,
       CASE WHEN document IS NOT NULL
            THEN coalesce(CAST(json_extract(document, '$.supports_deletes') AS VARCHAR), 'null')
                 NOT IN ('false', 'null', '0', '0.0', '-0.0', '""', '[]', '{}') END AS claims_deletes,
       CAST(0 AS BIGINT) AS n_deletes
FROM metadata
QUALIFY row_number() OVER (
    PARTITION BY connection_id, table_name ORDER BY document IS NULL, requested_at DESC, fetch_id DESC) = 1
