-- Daily summary from recorded logs: repair block times from headers, drop logs
-- still without one, decode, keep one row per event, aggregate per UTC day.
WITH contract AS (
  SELECT lower(address) AS c FROM chain_logs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), h AS (
  SELECT try_cast('0x' || coalesce(nullif(ltrim(substr(number, 3), '0'), ''), '0') AS BIGINT) AS block_number,
         min(CASE WHEN regexp_matches(timestamp, '^0x[0-9a-fA-F]+$')
                   AND length(ltrim(substr(timestamp, 3), '0')) <= 16
                  THEN try_cast('0x' || coalesce(nullif(ltrim(substr(timestamp, 3), '0'), ''), '0') AS BIGINT) END) AS seconds
  FROM block_headers
  WHERE regexp_matches(number, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(number, 3), '0')) <= 16
  GROUP BY 1
), filled AS (
  SELECT l.* REPLACE (
           CASE WHEN (l.blockTimestamp IS NULL OR l.blockTimestamp = '') AND h.seconds IS NOT NULL AND h.seconds <= 9223372036853
                THEN '0x' || lower(printf('%x', h.seconds)) ELSE l.blockTimestamp END AS blockTimestamp)
  FROM chain_logs l LEFT JOIN h
    ON (CASE WHEN regexp_matches(l.blockNumber, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(l.blockNumber, 3), '0')) <= 16
             THEN try_cast('0x' || coalesce(nullif(ltrim(substr(l.blockNumber, 3), '0'), ''), '0') AS BIGINT) END) = h.block_number
), parts AS (
  SELECT f.*,
         ltrim(substr(logIndex, 3), '0') AS li, ltrim(substr(blockNumber, 3), '0') AS bn,
         ltrim(substr(blockTimestamp, 3), '0') AS bt, ltrim(substr(data, 3), '0') AS am
  FROM filled f
  WHERE blockTimestamp IS NOT NULL AND blockTimestamp <> ''
    AND lower(address) = (SELECT c FROM contract)
    AND len(topics) >= 3
    AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
    AND regexp_matches(logIndex, '^0x[0-9a-fA-F]+$')
    AND regexp_matches(blockNumber, '^0x[0-9a-fA-F]+$')
    AND regexp_matches(data, '^0x[0-9a-fA-F]+$')
    AND regexp_matches(blockTimestamp, '^0x[0-9a-fA-F]+$')
), nums AS (
  SELECT *,
         CASE WHEN length(li) <= 16 THEN try_cast('0x' || CASE WHEN li = '' THEN '0' ELSE li END AS BIGINT) END AS log_index,
         CASE WHEN length(bn) <= 16 THEN try_cast('0x' || CASE WHEN bn = '' THEN '0' ELSE bn END AS BIGINT) END AS block_number,
         CASE WHEN length(bt) <= 16 THEN try_cast('0x' || CASE WHEN bt = '' THEN '0' ELSE bt END AS BIGINT) END AS seconds,
         CASE WHEN length(am) <= 32 THEN CAST('0x' || CASE WHEN am = '' THEN '0' ELSE am END AS UHUGEINT) END AS amount
  FROM parts
), decoded AS (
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
), canonical AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY block_timestamp DESC, amount_raw DESC,
                                 tx_hash DESC, log_index DESC, block_number DESC, from_address DESC, to_address DESC) AS rn
    FROM decoded) WHERE rn = 1
)
SELECT CAST(block_timestamp AS DATE) AS day,
       count(*) AS transfer_count,
       CAST(sum(amount_raw * 0.000001) AS DECIMAL(38,6)) AS volume_token,
       count(DISTINCT from_address) AS unique_senders,
       CAST(CAST(sum(amount_raw * 0.000001) AS DECIMAL(38,6)) AS DOUBLE) / count(*) AS avg_amount_token
FROM canonical GROUP BY 1 ORDER BY 1
