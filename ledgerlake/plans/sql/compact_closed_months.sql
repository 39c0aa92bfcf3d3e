-- The landing table after compaction: every stored row once, with its month.
SELECT event_id, tx_hash, log_index, block_number, timezone('UTC', block_timestamp) AS block_timestamp,
       from_address, to_address, amount_raw, timezone('UTC', ingested_at) AS ingested_at,
       CAST(year(timezone('UTC', block_timestamp)) * 100 + month(timezone('UTC', block_timestamp)) AS INTEGER) AS block_month
FROM raw_transfers
