-- Logs whose valid hex block lies in the hourly window [h - 7200, h] at the chain head h.
WITH contract AS (
  SELECT lower(address) AS c FROM chain_logs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), head AS (
  SELECT max(try_cast('0x' || coalesce(nullif(ltrim(substr(blockNumber, 3), '0'), ''), '0') AS BIGINT)) AS h
  FROM chain_logs
  WHERE lower(address) = (SELECT c FROM contract) AND len(topics) >= 3
    AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
    AND regexp_matches(logIndex, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(logIndex, 3), '0')) <= 16
    AND regexp_matches(blockNumber, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(blockNumber, 3), '0')) <= 16
    AND regexp_matches(data, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(data, 3), '0')) <= 32
    AND CAST('0x' || coalesce(nullif(ltrim(substr(data, 3), '0'), ''), '0') AS UHUGEINT) < CAST('100000000000000000000000000000000000000' AS UHUGEINT)
    AND (blockTimestamp IS NULL OR (regexp_matches(blockTimestamp, '^0x[0-9a-fA-F]+$')
         AND length(ltrim(substr(blockTimestamp, 3), '0')) <= 16
         AND try_cast('0x' || coalesce(nullif(ltrim(substr(blockTimestamp, 3), '0'), ''), '0') AS BIGINT) <= 9223372036853))
)
SELECT l.* FROM chain_logs l
WHERE regexp_matches(blockNumber, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(blockNumber, 3), '0')) <= 16
  AND try_cast('0x' || coalesce(nullif(ltrim(substr(blockNumber, 3), '0'), ''), '0') AS BIGINT)
      BETWEEN (SELECT h FROM head) - 7200 AND (SELECT h FROM head)
