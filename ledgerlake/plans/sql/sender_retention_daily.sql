-- Per first day of sending and every number of days after it: senders of that cohort active then.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, block_timestamp DESC, amount_raw DESC,
                                 from_address DESC, tx_hash DESC, log_index DESC, block_number DESC, to_address DESC) AS rn
    FROM raw_transfers) WHERE rn = 1), f AS (
  SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, lower(from_address) AS a, lower(to_address) AS b,
         CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS v FROM latest WHERE amount_raw <> 0
), c AS (SELECT a, min(day) AS cohort_day FROM f WHERE a IS NOT NULL GROUP BY a),
n AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day),
g AS (SELECT cohort_day, cohort_size, CAST(unnest(range(0, (SELECT max(day) FROM f) - cohort_day + 1)) AS INTEGER) AS days_after FROM n),
x AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(DISTINCT f.a) AS k FROM f JOIN c ON f.a = c.a GROUP BY ALL)
SELECT g.cohort_day, g.days_after, cohort_size, coalesce(k, 0) AS active_senders, coalesce(k, 0) / cohort_size AS share
FROM g LEFT JOIN x ON g.cohort_day = x.cohort_day AND g.days_after = x.days_after
