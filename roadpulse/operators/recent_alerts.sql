-- The ten newest alerts over all history, numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, id DESC) AS INTEGER) AS position,
       sensor_id, event_time, vehicle_count, avg_speed
FROM critical_alerts
ORDER BY event_time DESC, id DESC
LIMIT 10
