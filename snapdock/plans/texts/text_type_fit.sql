-- How many values of each text column fit each type, and the first type that nine in ten fit.
WITH names AS (
    SELECT unnest(['is_valid', 'channel', 'strength', 'pulses', 'total_pulses', 'ratio', 'reading', 'cost',
                   'read_on', 'read_at', 'digest', 'remark', 'location']) AS column_name
),
texts AS (
    SELECT column_name, nullif(trim(raw, ' '), '') AS text
    FROM meter_texts UNPIVOT (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
),
counts AS (
    SELECT column_name, count(text) AS n_values,
        count(*) FILTER (lower(text) IN ('true', 'false', '1', '0')) AS n_boolean,
        count(TRY_CAST(text AS INTEGER)) FILTER (regexp_full_match(text, '[+-]?[0-9]+')) AS n_integer,
        count(TRY_CAST(text AS BIGINT)) FILTER (regexp_full_match(text, '[+-]?[0-9]+')) AS n_long,
        count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                         AND isfinite(TRY_CAST(text AS DOUBLE))) AS n_double,
        count(TRY_CAST(text AS DATE)) FILTER (
            regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001') AS n_date,
        count(TRY_CAST(text AS TIMESTAMP)) FILTER (
            regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
            AND text >= '0001') AS n_timestamp
    FROM names LEFT JOIN texts USING (column_name)
    GROUP BY column_name
)
SELECT *, CASE WHEN n_values = 0 THEN 'string'
               WHEN 10 * n_boolean >= 9 * n_values THEN 'boolean'
               WHEN 10 * n_integer >= 9 * n_values THEN 'integer'
               WHEN 10 * n_long >= 9 * n_values THEN 'long'
               WHEN 10 * n_double >= 9 * n_values THEN 'double'
               WHEN 10 * n_date >= 9 * n_values THEN 'date'
               WHEN 10 * n_timestamp >= 9 * n_values THEN 'timestamp'
               ELSE 'string' END AS suggested_type
FROM counts
