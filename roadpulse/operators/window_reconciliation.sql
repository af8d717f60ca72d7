-- Latest stored window revisions against windows recomputed from the reading log.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY computed_at DESC, id DESC) AS rn
        FROM congestion_windows
    ) WHERE rn = 1
),
w AS (
    SELECT sensor_id,
           epoch_us(event_time) - (epoch_us(event_time) % 300000000) AS ws,
           CAST(SUM(vehicle_count) AS HUGEINT) AS v,
           CAST(SUM(CAST(avg_speed * 100 AS BIGINT)) AS HUGEINT) AS s,
           CAST(COUNT(*) AS HUGEINT) AS n
    FROM sensor_readings
    GROUP BY 1, 2
),
rc AS (
    SELECT sensor_id, ws, v,
           CAST(CAST(sign(v * (6000 * n - s)) * ((2 * abs(v * (6000 * n - s)) * 10000 + 900000 * n) // (1800000 * n))
                AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(18, 4)) AS idx
    FROM w
)
SELECT COALESCE(l.sensor_id, rc.sensor_id) AS sensor_id,
       COALESCE(l.window_start, to_timestamp(rc.ws // 1000000)) AS window_start,
       l.total_vehicle_count AS stored_total,
       CAST(rc.v AS BIGINT) AS recomputed_total,
       l.congestion_index AS stored_index,
       rc.idx AS recomputed_index,
       CASE WHEN l.sensor_id IS NULL THEN 'recomputed_only'
            WHEN rc.sensor_id IS NULL THEN 'stored_only'
            WHEN l.total_vehicle_count = rc.v AND l.congestion_index = rc.idx THEN 'match'
            ELSE 'differs' END AS status
FROM latest l
FULL OUTER JOIN rc ON l.sensor_id = rc.sensor_id AND epoch_us(l.window_start) = rc.ws
