-- The fact mart a rebuild publishes.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, block_timestamp DESC, amount_raw DESC,
                                 from_address DESC, tx_hash DESC, log_index DESC, block_number DESC, to_address DESC) AS rn
    FROM raw_transfers) WHERE rn = 1), e AS (SELECT event_id, tx_hash, CAST(log_index AS INTEGER) AS log_index, CAST(block_number AS BIGINT) AS block_number,
         timezone('UTC', block_timestamp) AS block_timestamp, lower(from_address) AS from_address,
         lower(to_address) AS to_address, CAST(amount_raw AS DECIMAL(38,0)) AS amount_raw,
         timezone('UTC', ingested_at) AS ingested_at, CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS amount_token FROM latest)
SELECT *, CASE WHEN amount_token >= 100000 THEN 'mega' WHEN amount_token >= 10000 THEN 'whale'
            WHEN amount_token >= 1000 THEN 'large' WHEN amount_token >= 100 THEN 'medium'
            WHEN amount_token >= 10 THEN 'small' ELSE 'micro' END AS size_bucket FROM e WHERE amount_raw <> 0
