-- The named entries of every good listing, in listed order.
WITH listings AS (
    SELECT DISTINCT run_id, connection_id, requested_at, http_status,
           CASE WHEN http_status < 400 AND json_valid(body) THEN
               CASE WHEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.tables'), 'ARRAY') = 'ARRAY'
                    THEN json_extract(body, '$.tables[*]') END
           END AS entries
    FROM listing_responses
),
entries AS (
    SELECT run_id, connection_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM listings
)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY position) - 1 AS INTEGER) AS ordinal, connection_id,
       json_extract_string(entry, '$.table') AS table_name,
       CASE WHEN json_type(entry, '$.ingestion_type') = 'VARCHAR'
            THEN json_extract_string(entry, '$.ingestion_type') END AS ingestion_type
FROM entries WHERE json_type(entry, '$.table') = 'VARCHAR'
