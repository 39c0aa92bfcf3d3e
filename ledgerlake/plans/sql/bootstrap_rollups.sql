-- Daily rows a bootstrap writes into an empty daily rollup.
SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, count(*) AS transfer_count,
       CAST(sum(amount_raw) AS DECIMAL(38,0)) AS volume_raw, count(DISTINCT from_address) AS unique_senders,
       CAST(CAST(sum(amount_raw) AS DECIMAL(38,0)) AS DOUBLE) / count(*) AS avg_amount_raw
FROM raw_transfers GROUP BY 1
