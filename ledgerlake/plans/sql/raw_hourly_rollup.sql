-- Hourly rollup of the landing table as stored.
SELECT date_trunc('hour', timezone('UTC', block_timestamp)) AS hour, count(*) AS transfer_count,
       CAST(sum(amount_raw) AS DECIMAL(38,0)) AS volume_raw, count(DISTINCT from_address) AS unique_senders
FROM raw_transfers GROUP BY 1
