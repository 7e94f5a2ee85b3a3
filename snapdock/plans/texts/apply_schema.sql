-- The meter readings in their declared types.
WITH trimmed AS (
    SELECT row_id, remark, location, nullif(trim(COLUMNS(* EXCLUDE (row_id, remark, location)), ' '), '')
    FROM meter_texts
),
typed AS (
    SELECT row_id,
        CASE WHEN lower(t.is_valid) IN ('true', '1') THEN true
             WHEN lower(t.is_valid) IN ('false', '0') THEN false END AS is_valid,
        CASE WHEN regexp_full_match(t.channel, '[+-]?[0-9]+') THEN TRY_CAST(t.channel AS TINYINT) END AS channel,
        CASE WHEN regexp_full_match(t.strength, '[+-]?[0-9]+') THEN TRY_CAST(t.strength AS SMALLINT) END AS strength,
        CASE WHEN regexp_full_match(t.pulses, '[+-]?[0-9]+') THEN TRY_CAST(t.pulses AS INTEGER) END AS pulses,
        CASE WHEN regexp_full_match(t.total_pulses, '[+-]?[0-9]+')
             THEN TRY_CAST(t.total_pulses AS BIGINT) END AS total_pulses,
        CASE WHEN regexp_full_match(t.ratio, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(t.ratio AS FLOAT)) THEN TRY_CAST(t.ratio AS FLOAT) END AS ratio,
        CASE WHEN regexp_full_match(t.reading, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(t.reading AS DOUBLE)) THEN TRY_CAST(t.reading AS DOUBLE) END AS reading,
        CASE WHEN regexp_full_match(t.cost, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(t.cost AS DECIMAL(19,4)) END AS cost,
        CASE WHEN regexp_full_match(t.read_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND t.read_on >= '0001'
             THEN TRY_CAST(t.read_on AS DATE) END AS read_on,
        CASE WHEN regexp_full_match(
                t.read_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              AND t.read_at >= '0001' THEN TRY_CAST(left(t.read_at, 26) || '+00' AS TIMESTAMPTZ) END AS read_at,
        CASE WHEN regexp_full_match(t.digest, '([0-9a-fA-F]{2})+') THEN unhex(t.digest) END AS digest,
        remark, location
    FROM trimmed t
)
SELECT v.*,
       CAST(t.is_valid IS NOT NULL AND v.is_valid IS NULL AS INTEGER)
       + CAST(t.channel IS NOT NULL AND v.channel IS NULL AS INTEGER)
       + CAST(t.strength IS NOT NULL AND v.strength IS NULL AS INTEGER)
       + CAST(t.pulses IS NOT NULL AND v.pulses IS NULL AS INTEGER)
       + CAST(t.total_pulses IS NOT NULL AND v.total_pulses IS NULL AS INTEGER)
       + CAST(t.ratio IS NOT NULL AND v.ratio IS NULL AS INTEGER)
       + CAST(t.reading IS NOT NULL AND v.reading IS NULL AS INTEGER)
       + CAST(t.cost IS NOT NULL AND v.cost IS NULL AS INTEGER)
       + CAST(t.read_on IS NOT NULL AND v.read_on IS NULL AS INTEGER)
       + CAST(t.read_at IS NOT NULL AND v.read_at IS NULL AS INTEGER)
       + CAST(t.digest IS NOT NULL AND v.digest IS NULL AS INTEGER) AS n_rejected
FROM typed v JOIN trimmed t USING (row_id)
