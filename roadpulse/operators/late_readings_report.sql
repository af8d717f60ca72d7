-- Per sensor and local day: readings later than the 10-minute watermark or ahead of the broker clock.
SELECT sensor_id,
       CAST(make_timestamp(epoch_us(event_time) + 19800000000) AS DATE) AS day,
       COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) > 600000000) AS late_readings,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) < 0) AS future_readings,
       max(epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0 AS max_delay_seconds
FROM sensor_readings
GROUP BY 1, 2
