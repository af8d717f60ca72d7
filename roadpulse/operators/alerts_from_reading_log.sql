-- Alerts rebuilt from stored readings: stored speed strictly below 10.00.
SELECT id, sensor_id, event_time, vehicle_count, avg_speed, 'SPEED_BELOW_10' AS alert_type
FROM sensor_readings
WHERE avg_speed < 10.00
