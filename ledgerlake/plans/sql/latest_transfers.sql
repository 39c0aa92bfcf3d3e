-- Newest observation of each event (ties: block time, amount, sender), plus token amount.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, block_timestamp DESC, amount_raw DESC,
                                 from_address DESC, tx_hash DESC, log_index DESC, block_number DESC, to_address DESC) AS rn
    FROM raw_transfers) WHERE rn = 1)
SELECT event_id, tx_hash, log_index, block_number, timezone('UTC', block_timestamp) AS block_timestamp,
       from_address, to_address, amount_raw, timezone('UTC', ingested_at) AS ingested_at,
       CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS amount_token
FROM latest
