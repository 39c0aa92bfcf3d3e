-- Every stored row plus the exact token amount.
SELECT event_id, tx_hash, log_index, block_number, timezone('UTC', block_timestamp) AS block_timestamp,
       from_address, to_address, amount_raw, timezone('UTC', ingested_at) AS ingested_at,
       CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS amount_token
FROM raw_transfers
