-- Reads and their failures per UTC hour of request.
WITH reads AS (SELECT DISTINCT fetch_id, connection_id, requested_at, http_status, elapsed_ms FROM read_responses)
SELECT to_timestamp(floor(epoch_us(requested_at) / 3600000000) * 3600) AS hour_start, count(*) AS n_reads,
       count(*) FILTER (http_status IS NULL) AS n_no_response,
       count(*) FILTER (http_status = 404) AS n_404,
       count(*) FILTER (http_status >= 400 AND http_status <> 404) AS n_http_errors,
       count(DISTINCT connection_id) FILTER (http_status IS NULL OR http_status >= 400) AS n_connections_hit,
       max(elapsed_ms) AS max_elapsed_ms
FROM reads
GROUP BY 1
