-- Per UTC day: stored rows, distinct events, and rows beyond one per event.
SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, count(*) AS raw_rows,
       count(DISTINCT event_id) AS events, count(*) - count(DISTINCT event_id) AS replay_rows
FROM raw_transfers GROUP BY 1
