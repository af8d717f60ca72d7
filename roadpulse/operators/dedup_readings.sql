-- One reading per group of copies (same sensor, time, count and speed): the smallest id.
SELECT id, sensor_id, event_time, processing_time, vehicle_count, avg_speed, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, event_time, vehicle_count, avg_speed ORDER BY id) AS rn
    FROM sensor_readings
)
WHERE rn = 1
