-- Refused records per source and reason: rows and distinct records.
WITH rejected AS (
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
),
contract AS (SELECT lower(address) AS c FROM chain_logs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
logs AS (
  SELECT l.*,
    CASE WHEN len(topics) < 3 THEN 'malformed_topics'
         WHEN lower(topics[1]) IS DISTINCT FROM '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef' THEN 'skip'
         WHEN NOT coalesce(regexp_matches(logIndex, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(logIndex, 3), '0')) <= 16
                           AND try_cast('0x' || coalesce(nullif(ltrim(substr(logIndex, 3), '0'), ''), '0') AS BIGINT) IS NOT NULL, false)
           OR NOT coalesce(regexp_matches(blockNumber, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(blockNumber, 3), '0')) <= 16
                           AND try_cast('0x' || coalesce(nullif(ltrim(substr(blockNumber, 3), '0'), ''), '0') AS BIGINT) IS NOT NULL, false)
           OR NOT coalesce(regexp_matches(data, '^0x[0-9a-fA-F]+$'), false)
           OR (blockTimestamp IS NOT NULL AND blockTimestamp <> '' AND NOT coalesce(
                   regexp_matches(blockTimestamp, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(blockTimestamp, 3), '0')) <= 16
                   AND try_cast('0x' || coalesce(nullif(ltrim(substr(blockTimestamp, 3), '0'), ''), '0') AS BIGINT) <= 9223372036853, false))
           THEN 'bad_hex'
         WHEN blockTimestamp = '' THEN 'empty_timestamp'
         WHEN length(ltrim(substr(data, 3), '0')) > 32
           OR CAST('0x' || coalesce(nullif(ltrim(substr(data, 3), '0'), ''), '0') AS UHUGEINT)
              >= CAST('100000000000000000000000000000000000000' AS UHUGEINT) THEN 'amount_overflow'
    END AS reason
  FROM chain_logs l WHERE lower(address) = (SELECT c FROM contract)
)
SELECT 'chain_logs' AS source, transactionHash || ':' || logIndex AS record, reason, data AS payload
FROM logs WHERE reason IS NOT NULL AND reason <> 'skip'
UNION ALL
SELECT 'transfer_messages', CAST(t.partition AS VARCHAR) || ':' || CAST(t."offset" AS VARCHAR),
       CASE WHEN NOT coalesce(json_valid(t.value), false) THEN 'invalid_json'
            WHEN json_type(CAST(t.value AS JSON)) <> 'OBJECT' THEN 'not_object'
            WHEN p.partition IS NULL THEN 'missing_key'
            ELSE 'bad_value' END,
       t.value
FROM transfer_messages t
LEFT JOIN p ON p.partition = t.partition AND p."offset" = t."offset"
LEFT JOIN ok ON ok.partition = t.partition AND ok."offset" = t."offset"
WHERE ok.partition IS NULL
)
SELECT source, reason, count(*) AS rows, count(DISTINCT record) AS records FROM rejected GROUP BY 1, 2
