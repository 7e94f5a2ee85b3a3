-- The tables that join or leave a group from one good listing to the next.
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
steps AS (
    SELECT run_id, connection_id, requested_at,
           lag(run_id) OVER (PARTITION BY connection_id ORDER BY requested_at, run_id) AS previous_id
    FROM listings WHERE entries IS NOT NULL
),
mentions AS (
    SELECT s.*, table_name, 'added' AS change FROM steps s JOIN names USING (run_id)
    UNION ALL
    SELECT s.*, table_name, 'removed' FROM steps s JOIN names n ON n.run_id = s.previous_id
)
SELECT run_id, table_name, connection_id, min(change) AS change, requested_at AS changed_at
FROM mentions
GROUP BY run_id, table_name, connection_id, requested_at
HAVING count(*) = 1
