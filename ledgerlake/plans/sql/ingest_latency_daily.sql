-- Lag from block to first landing of every event, per day of block time.
WITH first AS (
  SELECT arg_max(block_timestamp, block_timestamp) AS block, any_value(ingested_at) AS landed
  FROM (SELECT *, min(ingested_at) OVER (PARTITION BY event_id) AS earliest FROM raw_transfers)
  WHERE ingested_at = earliest GROUP BY event_id
), lags AS (
  SELECT CAST(timezone('UTC', block) AS DATE) AS day, (epoch_us(landed) - epoch_us(block)) / 1000000 AS lag FROM first
)
SELECT day, count(*) AS events, quantile_disc(lag, 0.5) AS median_lag, quantile_disc(lag, 0.95) AS p95_lag,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag > 7200) AS late_events
FROM lags GROUP BY day
