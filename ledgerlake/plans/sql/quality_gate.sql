-- The four checks over the canonical fact mart and the landing table.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, block_timestamp DESC, amount_raw DESC,
                                 from_address DESC, tx_hash DESC, log_index DESC, block_number DESC, to_address DESC) AS rn
    FROM raw_transfers) WHERE rn = 1), e AS (SELECT event_id, tx_hash, CAST(log_index AS INTEGER) AS log_index, CAST(block_number AS BIGINT) AS block_number,
         timezone('UTC', block_timestamp) AS block_timestamp, lower(from_address) AS from_address,
         lower(to_address) AS to_address, CAST(amount_raw AS DECIMAL(38,0)) AS amount_raw,
         timezone('UTC', ingested_at) AS ingested_at, CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS amount_token FROM latest),
facts AS (SELECT *, CASE WHEN amount_token >= 100000 THEN 'mega' WHEN amount_token >= 10000 THEN 'whale'
            WHEN amount_token >= 1000 THEN 'large' WHEN amount_token >= 100 THEN 'medium'
            WHEN amount_token >= 10 THEN 'small' ELSE 'micro' END AS size_bucket FROM e WHERE amount_raw <> 0),
u AS (SELECT count(*) AS n FROM (SELECT event_id FROM facts WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
nn AS (SELECT count(*) AS n FROM facts WHERE event_id IS NULL OR amount_raw IS NULL),
av AS (SELECT count(*) AS n FROM facts WHERE size_bucket IS NOT NULL AND size_bucket NOT IN ('micro', 'small', 'medium', 'large', 'whale', 'mega')),
fr AS (SELECT count(*) AS n FROM raw_transfers WHERE timezone('UTC', block_timestamp) >= TIMESTAMP '2025-03-16 00:00:00' - INTERVAL 2 HOUR)
SELECT 'unique' AS check_name, n AS count, n = 0 AS passed FROM u
UNION ALL SELECT 'not_null', n, n = 0 FROM nn
UNION ALL SELECT 'accepted_values', n, n = 0 FROM av
UNION ALL SELECT 'freshness', n, n > 0 FROM fr
