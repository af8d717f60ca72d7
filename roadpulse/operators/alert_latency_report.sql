-- Per local day: alert count and min, median, mean and max of alerted_at - event_time in seconds.
SELECT CAST(make_timestamp(epoch_us(event_time) + 19800000000) AS DATE) AS day,
       COUNT(*) AS alerts,
       min(epoch_us(alerted_at) - epoch_us(event_time)) / 1000000.0 AS min_latency_s,
       quantile_cont(epoch_us(alerted_at) - epoch_us(event_time), 0.5) / 1000000.0 AS median_latency_s,
       CAST(SUM(epoch_us(alerted_at) - epoch_us(event_time)) AS DOUBLE) / COUNT(*) / 1000000.0 AS mean_latency_s,
       max(epoch_us(alerted_at) - epoch_us(event_time)) / 1000000.0 AS max_latency_s
FROM critical_alerts
GROUP BY 1
