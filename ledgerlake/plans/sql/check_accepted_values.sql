-- Size labels outside the six accepted ones.
WITH e AS (SELECT event_id, tx_hash, CAST(log_index AS INTEGER) AS log_index, CAST(block_number AS BIGINT) AS block_number,
         timezone('UTC', block_timestamp) AS block_timestamp, lower(from_address) AS from_address,
         lower(to_address) AS to_address, CAST(amount_raw AS DECIMAL(38,0)) AS amount_raw,
         timezone('UTC', ingested_at) AS ingested_at, CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS amount_token FROM raw_transfers), mart AS (SELECT *, CASE WHEN amount_token >= 100000 THEN 'mega' WHEN amount_token >= 10000 THEN 'whale'
            WHEN amount_token >= 1000 THEN 'large' WHEN amount_token >= 100 THEN 'medium'
            WHEN amount_token >= 10 THEN 'small' ELSE 'micro' END AS size_bucket FROM e WHERE amount_raw <> 0)
SELECT size_bucket, count(*) AS rows FROM mart
WHERE size_bucket IS NOT NULL AND size_bucket NOT IN ('micro', 'small', 'medium', 'large', 'whale', 'mega') GROUP BY 1
