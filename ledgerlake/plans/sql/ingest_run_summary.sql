-- Per backfill run: ranges, blocks (failed included), logs of succeeding attempts,
-- rows the backfill appends, and ranges skipped (fetch failures or missing headers).
WITH contract AS (
  SELECT lower(address) AS c FROM chain_logs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), r AS (
  SELECT run_id, start_block, end_block,
         min(CASE WHEN error IS NULL AND attempt <= 3 THEN attempt END) AS ok_attempt,
         arg_min(range_id, attempt) FILTER (WHERE error IS NULL AND attempt <= 3) AS ok_range_id
  FROM fetch_ranges WHERE feed = 'rpc_backfill' GROUP BY 1, 2, 3
), fetched AS (
  SELECT range_id, count(*) AS n FROM chain_logs GROUP BY 1
), h AS (
  SELECT try_cast('0x' || coalesce(nullif(ltrim(substr(number, 3), '0'), ''), '0') AS BIGINT) AS block_number,
         min(CASE WHEN regexp_matches(timestamp, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(timestamp, 3), '0')) <= 16
                  THEN try_cast('0x' || coalesce(nullif(ltrim(substr(timestamp, 3), '0'), ''), '0') AS BIGINT) END) AS seconds
  FROM block_headers
  WHERE regexp_matches(number, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(number, 3), '0')) <= 16
  GROUP BY 1
), tl AS (
  SELECT r.run_id, r.start_block, r.end_block, l.*,
         CASE WHEN regexp_matches(l.blockNumber, '^0x[0-9a-fA-F]+$') AND length(ltrim(substr(l.blockNumber, 3), '0')) <= 16
              THEN try_cast('0x' || coalesce(nullif(ltrim(substr(l.blockNumber, 3), '0'), ''), '0') AS BIGINT) END AS bnum
  FROM r JOIN chain_logs l ON l.range_id = r.ok_range_id
  WHERE lower(l.address) = (SELECT c FROM contract)
), tlf AS (
  SELECT tl.*,
         CASE WHEN (tl.blockTimestamp IS NULL OR tl.blockTimestamp = '') AND h.seconds IS NOT NULL AND h.seconds <= 9223372036853
              THEN '0x' || lower(printf('%x', h.seconds)) ELSE tl.blockTimestamp END AS ts2
  FROM tl LEFT JOIN h ON tl.bnum = h.block_number
), hf AS (
  SELECT DISTINCT run_id, start_block, end_block FROM tlf WHERE ts2 IS NULL OR ts2 = ''
), dec AS (
  SELECT t.run_id, count(*) AS n
  FROM tlf t LEFT JOIN hf ON t.run_id = hf.run_id AND t.start_block = hf.start_block AND t.end_block = hf.end_block
  WHERE hf.run_id IS NULL
    AND len(t.topics) >= 3
    AND lower(t.topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
    AND regexp_matches(t.logIndex, '^0x0*[0-9a-fA-F]{1,16}$')
    AND try_cast('0x' || coalesce(nullif(ltrim(substr(t.logIndex, 3), '0'), ''), '0') AS BIGINT) IS NOT NULL
    AND t.bnum IS NOT NULL
    AND regexp_matches(t.data, '^0x0*[0-9a-fA-F]{1,32}$')
    AND CAST('0x' || coalesce(nullif(ltrim(substr(t.data, 3), '0'), ''), '0') AS UHUGEINT)
        < CAST('100000000000000000000000000000000000000' AS UHUGEINT)
    AND regexp_matches(t.ts2, '^0x0*[0-9a-fA-F]{1,16}$')
    AND try_cast('0x' || coalesce(nullif(ltrim(substr(t.ts2, 3), '0'), ''), '0') AS BIGINT) <= 9223372036853
  GROUP BY 1
)
SELECT r.run_id, count(*) AS ranges,
       CAST(sum(r.end_block - r.start_block + 1) AS BIGINT) AS blocks_processed,
       CAST(coalesce(sum(CASE WHEN r.ok_attempt IS NOT NULL THEN coalesce(f.n, 0) END), 0) AS BIGINT) AS logs_fetched,
       CAST(coalesce(any_value(dec.n), 0) AS BIGINT) AS rows_inserted,
       count(*) FILTER (WHERE r.ok_attempt IS NULL OR hf.run_id IS NOT NULL) AS ranges_skipped
FROM r
LEFT JOIN fetched f ON f.range_id = r.ok_range_id
LEFT JOIN hf ON r.run_id = hf.run_id AND r.start_block = hf.start_block AND r.end_block = hf.end_block
LEFT JOIN dec ON dec.run_id = r.run_id
GROUP BY r.run_id
