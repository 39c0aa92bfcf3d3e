-- Backfill ranges whose first three attempts all failed, with the last of them.
SELECT run_id, arg_max(timezone('UTC', requested_at), attempt) AS failed_at, start_block, end_block,
       arg_max(error, attempt) AS error
FROM fetch_ranges
WHERE feed = 'rpc_backfill' AND attempt <= 3
GROUP BY run_id, start_block, end_block
HAVING count(*) FILTER (WHERE error IS NULL) = 0
