-- Canonical table: newest raw row per event, plus the last-arriving message of
-- every event the raw table lacks.
WITH m AS (
  SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM transfer_messages
), p AS (
  SELECT partition, "offset", timestamp, value,
         json_extract_string(j, '$.event_id') AS event_id, json_extract_string(j, '$.tx_hash') AS tx_hash,
         json_extract_string(j, '$.log_index') AS log_index, json_extract_string(j, '$.block_number') AS block_number,
         json_extract_string(j, '$.block_timestamp') AS block_timestamp, json_extract_string(j, '$.from_address') AS from_address,
         json_extract_string(j, '$.to_address') AS to_address, json_extract_string(j, '$.amount_raw') AS amount_raw,
         json_extract_string(j, '$.ingested_at') AS ingested_at
  FROM m
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND list_has_all(json_keys(j), ['event_id', 'tx_hash', 'log_index', 'block_number', 'block_timestamp',
                                    'from_address', 'to_address', 'amount_raw', 'ingested_at'])
), c AS (
  SELECT p.*,
         CASE WHEN regexp_matches(log_index, '^[0-9]+$') THEN try_cast(log_index AS BIGINT) END AS li,
         CASE WHEN regexp_matches(block_number, '^[0-9]+$') THEN try_cast(block_number AS BIGINT) END AS bn,
         CASE WHEN regexp_matches(block_timestamp, '^[0-9]+$') THEN try_cast(block_timestamp AS BIGINT) END AS secs,
         CASE WHEN regexp_matches(amount_raw, '^[0-9]+$') AND length(ltrim(amount_raw, '0')) <= 38
              THEN CAST(CASE WHEN ltrim(amount_raw, '0') = '' THEN '0' ELSE ltrim(amount_raw, '0') END AS DECIMAL(38,0)) END AS amt,
         CASE WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$')
              THEN timezone('UTC', try_cast(ingested_at AS TIMESTAMPTZ)) END AS ing
  FROM p
), ok AS (
  SELECT * FROM c
  WHERE event_id IS NOT NULL AND tx_hash IS NOT NULL AND from_address IS NOT NULL AND to_address IS NOT NULL
    AND li IS NOT NULL AND bn IS NOT NULL AND secs IS NOT NULL AND secs <= 9223372036853
    AND amt IS NOT NULL AND ing IS NOT NULL
), w AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn FROM ok
), latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, block_timestamp DESC, amount_raw DESC,
                                 from_address DESC, tx_hash DESC, log_index DESC, block_number DESC, to_address DESC) AS rn
    FROM raw_transfers) WHERE rn = 1)
SELECT event_id, tx_hash, log_index, block_number, timezone('UTC', block_timestamp) AS block_timestamp,
       from_address, to_address, amount_raw, timezone('UTC', ingested_at) AS ingested_at,
       CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS amount_token
FROM latest
UNION ALL
SELECT event_id, tx_hash, li, bn, make_timestamp(secs * 1000000), from_address, to_address, amt, ing,
       CAST(amt * 0.000001 AS DECIMAL(38,6))
FROM w WHERE rn = 1 AND event_id NOT IN (SELECT event_id FROM raw_transfers)
