-- Identity of every stored row from hash and index.
SELECT tx_hash, log_index, sha256(tx_hash || ':' || CAST(log_index AS VARCHAR)) AS event_id FROM raw_transfers
