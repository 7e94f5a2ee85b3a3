WITH reads AS (
    SELECT DISTINCT fetch_id, connection_id, epoch_us(requested_at) AS opened,
           epoch_us(requested_at) + 1000 * elapsed_ms::BIGINT AS closed,
           nullif(translate(regexp_extract(base_url, '://([^/:]*)', 1),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host
    FROM read_responses LEFT JOIN source_connections USING (connection_id)
    WHERE elapsed_ms > 0
), instants AS (
    SELECT host, instant, sum(sum(step)) OVER in_time AS n_open, lead(instant) OVER in_time - instant AS lasts
    FROM (SELECT host, opened AS instant, 1 AS step FROM reads UNION ALL SELECT host, closed, -1 FROM reads)
    GROUP BY host, instant
    WINDOW in_time AS (PARTITION BY host ORDER BY instant)
), loads AS (
    SELECT host, max(n_open)::BIGINT AS peak_reads,
           make_timestamptz(first(instant ORDER BY n_open DESC, instant)) AS peak_at,
           sum(if(n_open > 0, lasts, 0))::BIGINT AS busy_us, sum(if(n_open > 2, lasts, 0))::BIGINT AS over_limit_us
    FROM instants GROUP BY host
)
SELECT volumes.*, peak_reads, peak_at, busy_us, over_limit_us
FROM (SELECT host, count(*) AS n_reads, count(DISTINCT connection_id) AS n_connections FROM reads GROUP BY host) volumes
JOIN loads ON volumes.host IS NOT DISTINCT FROM loads.host
