-- Latest stored reading per sensor (greatest event_time, then id), slow flag and label.
SELECT sensor_id, event_time, vehicle_count, avg_speed,
       avg_speed < 15 AS is_slow,
       regexp_replace(sensor_id, '^([^J]*)J', '\1Junction ') AS label
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, id DESC) AS rn
    FROM sensor_readings
)
WHERE rn = 1
