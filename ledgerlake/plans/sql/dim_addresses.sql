-- Per address of the fact mart: activity span, both directions' totals, distinct other addresses.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, block_timestamp DESC, amount_raw DESC,
                                 from_address DESC, tx_hash DESC, log_index DESC, block_number DESC, to_address DESC) AS rn
    FROM raw_transfers) WHERE rn = 1), f AS (
  SELECT timezone('UTC', block_timestamp) AS t, lower(from_address) AS a, lower(to_address) AS b,
         CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS v FROM latest WHERE amount_raw <> 0
), s AS (
  SELECT a AS address, b AS other, t, 1 AS sent, v AS vs, 0 AS vr FROM f
  UNION ALL SELECT b, a, t, 0, 0, v FROM f
)
SELECT address, min(t) AS first_seen, max(t) AS last_seen, CAST(sum(sent) AS BIGINT) AS sent,
       CAST(sum(1 - sent) AS BIGINT) AS received, CAST(sum(vs) AS DECIMAL(38,6)) AS volume_sent,
       CAST(sum(vr) AS DECIMAL(38,6)) AS volume_received,
       count(DISTINCT other) FILTER (WHERE other <> address) AS counterparties
FROM s WHERE address IS NOT NULL GROUP BY address
