-- Verdict per recorded log: malformed (< 3 topics), skip (foreign topic 0), keep.
SELECT range_id, transactionHash, logIndex,
       CASE WHEN len(topics) < 3 THEN 'malformed'
            WHEN lower(topics[1]) IS DISTINCT FROM '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef' THEN 'skip'
            ELSE 'keep' END AS verdict
FROM chain_logs
