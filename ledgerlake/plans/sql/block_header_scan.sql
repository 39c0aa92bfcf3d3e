-- One row per valid hex block number: least valid hex time, completeness.
WITH h AS (
  SELECT try_cast('0x' || coalesce(nullif(ltrim(substr(number, 3), '0'), ''), '0') AS BIGINT) AS block_number,
         CASE WHEN regexp_matches(timestamp, '^0x[0-9a-fA-F]+$')
              THEN try_cast('0x' || coalesce(nullif(ltrim(substr(timestamp, 3), '0'), ''), '0') AS BIGINT) END AS seconds
  FROM block_headers
  WHERE regexp_matches(number, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(number, 3), '0')) <= 16
)
SELECT block_number,
       make_timestamp(min(CASE WHEN seconds <= 9223372036853 THEN seconds END) * 1000000) AS block_timestamp,
       min(CASE WHEN seconds <= 9223372036853 THEN seconds END) IS NOT NULL AS complete
FROM h WHERE block_number IS NOT NULL GROUP BY block_number
