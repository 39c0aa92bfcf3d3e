-- Per address and day with transfers: received, sent, and all received minus all sent up to that day.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, block_timestamp DESC, amount_raw DESC,
                                 from_address DESC, tx_hash DESC, log_index DESC, block_number DESC, to_address DESC) AS rn
    FROM raw_transfers) WHERE rn = 1), f AS (
  SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, lower(from_address) AS a, lower(to_address) AS b,
         CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS v FROM latest WHERE amount_raw <> 0
), m AS (
  SELECT b AS address, day, v AS r, 0 AS s FROM f UNION ALL SELECT a, day, 0, v FROM f
), d AS (SELECT DISTINCT address, day FROM m WHERE address IS NOT NULL)
SELECT d.address, d.day, CAST(sum(r) FILTER (WHERE m.day = d.day) AS DECIMAL(38,6)) AS received,
       CAST(sum(s) FILTER (WHERE m.day = d.day) AS DECIMAL(38,6)) AS sent, CAST(sum(r) - sum(s) AS DECIMAL(38,6)) AS balance
FROM d JOIN m ON m.address = d.address AND m.day <= d.day GROUP BY d.address, d.day
