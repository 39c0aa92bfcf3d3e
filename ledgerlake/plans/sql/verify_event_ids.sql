-- Stored ids that differ from the identity of hash and index.
SELECT event_id, tx_hash, log_index, sha256(tx_hash || ':' || CAST(log_index AS VARCHAR)) AS expected_event_id
FROM raw_transfers
WHERE event_id IS DISTINCT FROM sha256(tx_hash || ':' || CAST(log_index AS VARCHAR))
