-- Per range: attempts used under the feed's allowance, outcome and token logs.
WITH contract AS (SELECT lower(address) AS c FROM chain_logs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
a AS (
  SELECT * FROM fetch_ranges
  WHERE attempt <= CASE WHEN feed = 'rpc_backfill' THEN 3 WHEN feed = 'live' THEN 4 ELSE 3 END
), g AS (
  SELECT run_id, feed, start_block, end_block,
         min(CASE WHEN error IS NULL THEN attempt END) AS ok_attempt,
         arg_min(range_id, CASE WHEN error IS NULL THEN attempt END) FILTER (WHERE error IS NULL) AS ok_range_id,
         arg_max(error, attempt) AS last_error, count(*) AS tried
  FROM a GROUP BY 1, 2, 3, 4
), n AS (SELECT range_id, count(*) AS logs FROM chain_logs WHERE lower(address) = (SELECT c FROM contract) GROUP BY 1)
SELECT g.run_id, g.feed, g.start_block, g.end_block,
       CAST(CASE WHEN ok_attempt IS NOT NULL THEN ok_attempt ELSE tried END AS INTEGER) AS attempts,
       ok_attempt IS NOT NULL AS ok,
       CASE WHEN ok_attempt IS NULL THEN last_error END AS error,
       CASE WHEN ok_attempt IS NOT NULL THEN coalesce(n.logs, 0) ELSE 0 END AS logs
FROM g LEFT JOIN n ON n.range_id = g.ok_range_id
