-- Decoded Transfer logs of the token contract (the address with most logs).
WITH contract AS (
  SELECT lower(address) AS c FROM chain_logs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), parts AS (
  SELECT l.*,
         ltrim(substr(logIndex, 3), '0') AS li, ltrim(substr(blockNumber, 3), '0') AS bn,
         ltrim(substr(blockTimestamp, 3), '0') AS bt, ltrim(substr(data, 3), '0') AS am
  FROM chain_logs l
  WHERE lower(address) = (SELECT c FROM contract)
    AND len(topics) >= 3
    AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
    AND regexp_matches(logIndex, '^0x[0-9a-fA-F]+$')
    AND regexp_matches(blockNumber, '^0x[0-9a-fA-F]+$')
    AND regexp_matches(data, '^0x[0-9a-fA-F]+$')
    AND (blockTimestamp IS NULL OR regexp_matches(blockTimestamp, '^0x[0-9a-fA-F]+$'))
), nums AS (
  SELECT *,
         CASE WHEN length(li) <= 16 THEN try_cast('0x' || CASE WHEN li = '' THEN '0' ELSE li END AS BIGINT) END AS log_index,
         CASE WHEN length(bn) <= 16 THEN try_cast('0x' || CASE WHEN bn = '' THEN '0' ELSE bn END AS BIGINT) END AS block_number,
         CASE WHEN blockTimestamp IS NULL THEN 0
              WHEN length(bt) <= 16 THEN try_cast('0x' || CASE WHEN bt = '' THEN '0' ELSE bt END AS BIGINT) END AS seconds,
         CASE WHEN length(am) <= 32 THEN CAST('0x' || CASE WHEN am = '' THEN '0' ELSE am END AS UHUGEINT) END AS amount
  FROM parts
)
SELECT sha256(transactionHash || ':' || CAST(log_index AS VARCHAR)) AS event_id,
       transactionHash AS tx_hash, log_index, block_number,
       make_timestamp(seconds * 1000000) AS block_timestamp,
       lower('0x' || right(topics[2], 40)) AS from_address,
       lower('0x' || right(topics[3], 40)) AS to_address,
       CAST(amount AS DECIMAL(38,0)) AS amount_raw
FROM nums
WHERE log_index IS NOT NULL AND block_number IS NOT NULL
  AND seconds IS NOT NULL AND seconds <= 9223372036853
  AND amount IS NOT NULL AND amount < CAST('100000000000000000000000000000000000000' AS UHUGEINT)
