-- The state of every connection, from its options and its listings.
WITH listings AS (
    SELECT DISTINCT run_id, connection_id, requested_at, http_status,
           CASE WHEN http_status < 400 AND json_valid(body) THEN
               CASE WHEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.tables'), 'ARRAY') = 'ARRAY'
                    THEN json_extract(body, '$.tables[*]') END
           END AS entries
    FROM listing_responses
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY requested_at DESC, run_id DESC) AS age
    FROM listings
),
history AS (
    SELECT connection_id, max(requested_at) FILTER (entries IS NOT NULL) AS last_good_at,
           coalesce(min(age) FILTER (http_status IS DISTINCT FROM 404) - 1, count(*)) AS n_trailing_404,
           bool_or(age = 1 AND entries IS NOT NULL) AS newest_is_good
    FROM ranked GROUP BY connection_id
)
SELECT connection_id, rtrim(c.base_url, '/') AS base_url,
       NOT coalesce(regexp_full_match(lower(verify_ssl), '[\s\pZ]*(false|0|no|off|)[\s\pZ]*'), false) AS verifies_tls,
       last_good_at, coalesce(h.n_trailing_404, 0) AS n_trailing_404,
       CASE WHEN coalesce(c.base_url, '') = '' OR coalesce(token, '') = '' THEN 'misconfigured'
            WHEN newest_is_good IS NULL THEN 'never_ran'
            WHEN h.n_trailing_404 > 0 THEN 'token_suspect'
            WHEN NOT newest_is_good THEN 'failing' ELSE 'ok' END AS state
FROM source_connections c LEFT JOIN history h USING (connection_id)
