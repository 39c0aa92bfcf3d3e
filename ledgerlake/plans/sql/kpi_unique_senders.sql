-- Exact distinct senders as stored.
SELECT count(DISTINCT from_address) AS value FROM raw_transfers
