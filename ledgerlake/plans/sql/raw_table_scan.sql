-- The landing table, every row, declared columns, times as UTC.
SELECT event_id, tx_hash, log_index, block_number, timezone('UTC', block_timestamp) AS block_timestamp,
       from_address, to_address, amount_raw, timezone('UTC', ingested_at) AS ingested_at
FROM raw_transfers
