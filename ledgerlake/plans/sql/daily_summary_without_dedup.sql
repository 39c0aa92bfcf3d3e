-- Daily mart over every stored row, replays included.
WITH e AS (SELECT event_id, tx_hash, CAST(log_index AS INTEGER) AS log_index, CAST(block_number AS BIGINT) AS block_number,
         timezone('UTC', block_timestamp) AS block_timestamp, lower(from_address) AS from_address,
         lower(to_address) AS to_address, CAST(amount_raw AS DECIMAL(38,0)) AS amount_raw,
         timezone('UTC', ingested_at) AS ingested_at, CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS amount_token FROM raw_transfers)
SELECT CAST(block_timestamp AS DATE) AS day, count(*) AS transfer_count,
       CAST(sum(amount_token) AS DECIMAL(38,6)) AS volume_token, count(DISTINCT from_address) AS unique_senders,
       CAST(CAST(sum(amount_token) AS DECIMAL(38,6)) AS DOUBLE) / count(*) AS avg_amount_token
FROM e GROUP BY 1 ORDER BY 1
