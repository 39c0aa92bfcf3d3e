-- Logs with a null or empty block time take their block's header time as hex.
WITH h AS (
  SELECT try_cast('0x' || coalesce(nullif(ltrim(substr(number, 3), '0'), ''), '0') AS BIGINT) AS block_number,
         min(CASE WHEN regexp_matches(timestamp, '^0x[0-9a-fA-F]+$')
                   AND length(ltrim(substr(timestamp, 3), '0')) <= 16
                  THEN try_cast('0x' || coalesce(nullif(ltrim(substr(timestamp, 3), '0'), ''), '0') AS BIGINT) END) AS seconds
  FROM block_headers
  WHERE regexp_matches(number, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(number, 3), '0')) <= 16
  GROUP BY 1
), l AS (
  SELECT *, CASE WHEN regexp_matches(blockNumber, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(blockNumber, 3), '0')) <= 16
                 THEN try_cast('0x' || coalesce(nullif(ltrim(substr(blockNumber, 3), '0'), ''), '0') AS BIGINT) END AS bnum
  FROM chain_logs
)
SELECT l.range_id, l.address, l.transactionHash, l.logIndex, l.blockNumber,
       CASE WHEN (l.blockTimestamp IS NULL OR l.blockTimestamp = '') AND h.seconds IS NOT NULL AND h.seconds <= 9223372036853
            THEN '0x' || lower(printf('%x', h.seconds)) ELSE l.blockTimestamp END AS blockTimestamp,
       l.topics, l.data, l.removed
FROM l LEFT JOIN h ON l.bnum = h.block_number
