-- The key and ingestion properties of every good metadata document.
WITH metadata AS (
    SELECT DISTINCT fetch_id, connection_id, table_name, requested_at,
           CASE WHEN http_status < 400 AND json_valid(body)
                THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS document
    FROM metadata_responses
)
SELECT fetch_id, connection_id, table_name,
       CASE WHEN coalesce(json_type(document, '$.primary_keys'), 'ARRAY') = 'ARRAY'
             AND list_has_all(['VARCHAR'], json_type(document, '$.primary_keys[*]'))
            THEN json_extract_string(document, '$.primary_keys[*]') END AS primary_keys,
       CAST([] AS VARCHAR[]) AS cursor_fields,
       CASE coalesce(json_type(document, '$.ingestion_type'), 'absent') WHEN 'absent' THEN 'snapshot'
            WHEN 'VARCHAR' THEN json_extract_string(document, '$.ingestion_type') END AS ingestion_type,
       coalesce(CAST(json_extract(document, '$.supports_deletes') AS VARCHAR), 'null')
           NOT IN ('false', 'null', '0', '0.0', '-0.0', '""', '[]', '{}') AS supports_deletes
FROM metadata WHERE document IS NOT NULL
