-- Staging: int log index, lower-cased addresses, exact decimal amount.
SELECT event_id, tx_hash, CAST(log_index AS INTEGER) AS log_index, CAST(block_number AS BIGINT) AS block_number,
       timezone('UTC', block_timestamp) AS block_timestamp, lower(from_address) AS from_address,
       lower(to_address) AS to_address, CAST(amount_raw AS DECIMAL(38,0)) AS amount_raw,
       timezone('UTC', ingested_at) AS ingested_at
FROM raw_transfers
