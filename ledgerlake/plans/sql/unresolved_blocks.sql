-- Blocks needing a time without a complete header, with their distinct ranges.
WITH h AS (
  SELECT try_cast('0x' || coalesce(nullif(ltrim(substr(number, 3), '0'), ''), '0') AS BIGINT) AS block_number
  FROM block_headers
  WHERE regexp_matches(number, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(number, 3), '0')) <= 16
    AND regexp_matches(timestamp, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(timestamp, 3), '0')) <= 16
    AND try_cast('0x' || coalesce(nullif(ltrim(substr(timestamp, 3), '0'), ''), '0') AS BIGINT) <= 9223372036853
), n AS (
  SELECT try_cast('0x' || coalesce(nullif(ltrim(substr(blockNumber, 3), '0'), ''), '0') AS BIGINT) AS block_number, range_id
  FROM chain_logs
  WHERE (blockTimestamp IS NULL OR blockTimestamp = '')
    AND regexp_matches(blockNumber, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(blockNumber, 3), '0')) <= 16
)
SELECT block_number, count(DISTINCT range_id) AS ranges
FROM n WHERE block_number IS NOT NULL AND block_number NOT IN (SELECT block_number FROM h WHERE block_number IS NOT NULL)
GROUP BY block_number
