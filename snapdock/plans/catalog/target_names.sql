-- The catalog name of each table in every connection's newest good listing.
WITH listings AS (
    SELECT DISTINCT run_id, connection_id, requested_at, http_status,
           CASE WHEN http_status < 400 AND json_valid(body) THEN
               CASE WHEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.tables'), 'ARRAY') = 'ARRAY'
                    THEN json_extract(body, '$.tables[*]') END
           END AS entries
    FROM listing_responses
),
names AS (
    SELECT DISTINCT run_id, json_extract_string(entry, '$.table') AS table_name
    FROM (SELECT run_id, unnest(entries) AS entry FROM listings) WHERE json_type(entry, '$.table') = 'VARCHAR'
),
newest AS (
    SELECT run_id, connection_id FROM listings WHERE entries IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY requested_at DESC, run_id DESC) = 1
),
targets AS (
    SELECT connection_id, table_name,
           CASE WHEN regexp_matches(table_name, '^[A-Za-z]') THEN '' ELSE 't_' END
           || lower(regexp_replace(table_name, '[^A-Za-z0-9]', '_', 'g')) AS target_name
    FROM newest JOIN names USING (run_id)
)
SELECT *, CAST(count(*) OVER sharing AS INTEGER) AS n_sharing,
       CASE WHEN table_name IN ('', '.', '..') THEN 'invalid'
            WHEN count(*) OVER sharing > 1 THEN 'collision' ELSE 'ok' END AS status
FROM targets
WINDOW sharing AS (PARTITION BY connection_id, target_name)
