-- Complete five-minute windows of accepted raw messages, from the speeds as sent.
WITH m AS (
    SELECT "partition", "offset", key, value, "timestamp" AS ingested_at, try(decode(value)) AS txt
    FROM traffic_raw
),
f AS (
    SELECT *,
           CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_obj
    FROM m
),
g AS (
    SELECT *,
           CASE WHEN is_obj THEN json_type(txt, '$.sensor_id') END AS t_sid,
           CASE WHEN is_obj THEN json_type(txt, '$.timestamp') END AS t_ts,
           CASE WHEN is_obj THEN json_type(txt, '$.vehicle_count') END AS t_vc,
           CASE WHEN is_obj THEN json_type(txt, '$.avg_speed_kmh') END AS t_sp,
           CASE WHEN is_obj THEN json_extract_string(txt, '$.sensor_id') END AS sid,
           CASE WHEN is_obj THEN json_extract_string(txt, '$.timestamp') END AS ts_text,
           CASE WHEN is_obj THEN json_extract_string(txt, '$.vehicle_count') END AS vc_text,
           CASE WHEN is_obj THEN json_extract_string(txt, '$.avg_speed_kmh') END AS sp_text
    FROM f
),
c AS (
    SELECT *,
           CASE WHEN t_vc IN ('UBIGINT', 'BIGINT') THEN try_cast(vc_text AS HUGEINT) END AS vc_big,
           (t_sp IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'))
               OR (t_sp = 'VARCHAR' AND sp_text IN ('NaN', 'Infinity', '-Infinity'))
               AS sp_is_number,
           CASE WHEN regexp_full_match(ts_text,
                    '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:?\d{2})$') THEN ts_text
                                   ELSE ts_text || 'Z' END AS TIMESTAMPTZ)
           END AS event_time,
           CASE WHEN t_sp IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN try_cast(sp_text AS DECIMAL(5, 2)) END
               AS avg_speed,
           CASE WHEN t_sp IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN try_cast(sp_text AS DOUBLE) END AS speed
    FROM g
),
v AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN 'not_json'
                WHEN t_sid IS NULL OR t_sid = 'NULL' OR t_ts IS NULL OR t_ts = 'NULL'
                     OR t_vc IS NULL OR t_vc = 'NULL' OR t_sp IS NULL OR t_sp = 'NULL' THEN 'missing_field'
                WHEN t_sid != 'VARCHAR' OR vc_big IS NULL OR vc_big < -2147483648 OR vc_big > 2147483647 OR NOT sp_is_number
                     THEN 'bad_type'
                WHEN event_time IS NULL THEN 'bad_timestamp'
                WHEN avg_speed IS NULL OR NOT isfinite(speed) THEN 'out_of_range'
                WHEN length(sid) > 50 THEN 'id_too_long'
           END AS reason
    FROM c
), w AS (
    SELECT sid AS sensor_id,
           epoch_us(event_time) - (epoch_us(event_time) % 300000000) AS ws,
           CAST(SUM(vc_big) AS HUGEINT) AS v,
           CAST(SUM(CAST(try_cast(sp_text AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)) AS HUGEINT) AS s,
           CAST(COUNT(*) AS HUGEINT) AS n
    FROM v
    WHERE reason IS NULL
    GROUP BY 1, 2
),
r AS (
    SELECT *, v * (60000000000 * n - s) AS p, 9000000000000 * n AS q FROM w
)
SELECT sensor_id,
       to_timestamp(ws // 1000000) AS window_start,
       to_timestamp((ws + 300000000) // 1000000) AS window_end,
       CAST(v AS BIGINT) AS total_vehicle_count,
       CAST(CAST(sign(s) * ((2 * abs(s) * 100 + 1000000000 * n) // (2000000000 * n)) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(5, 2)) AS avg_speed_window,
       CAST(CAST(sign(p) * ((2 * abs(p) * 10000 + q) // (2 * q)) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(18, 4))
           AS congestion_index,
       10 * p > 6 * q AS is_congested
FROM r
