-- Per local day of window_start: revisions, early and late writes, and delay statistics in seconds.
SELECT CAST(make_timestamp(epoch_us(window_start) + 19800000000) AS DATE) AS day,
       COUNT(*) AS revisions,
       COUNT(*) FILTER (WHERE epoch_us(computed_at) - epoch_us(window_end) < 0) AS open_revisions,
       COUNT(*) FILTER (WHERE epoch_us(computed_at) - epoch_us(window_end) > 600000000) AS late_revisions,
       min(epoch_us(computed_at) - epoch_us(window_end)) / 1000000.0 AS min_delay_s,
       CAST(SUM(epoch_us(computed_at) - epoch_us(window_end)) AS DOUBLE) / COUNT(*) / 1000000.0 AS mean_delay_s,
       max(epoch_us(computed_at) - epoch_us(window_end)) / 1000000.0 AS max_delay_s
FROM congestion_windows
GROUP BY 1
