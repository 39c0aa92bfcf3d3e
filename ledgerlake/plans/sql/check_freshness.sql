-- Rows at or after the clock (2025-03-16 00:00 UTC) minus two hours.
SELECT count(*) > 0 AS fresh, count(*) AS rows FROM raw_transfers
WHERE timezone('UTC', block_timestamp) >= TIMESTAMP '2025-03-16 00:00:00' - INTERVAL 2 HOUR
