-- Per day: events and volume of the report one hour after the day's end, and of all rows landed since.
WITH r AS (
  SELECT event_id, timezone('UTC', ingested_at) AS i, timezone('UTC', block_timestamp) AS t, amount_raw FROM raw_transfers
), days AS (SELECT DISTINCT CAST(t AS DATE) AS day FROM r), reports AS (
  SELECT day, event_id, t, amount_raw, row_number() OVER (PARTITION BY day, event_id ORDER BY i DESC, t DESC, amount_raw DESC) AS rn
  FROM days JOIN r ON i <= day + INTERVAL 25 HOUR
), a AS (SELECT day, event_id, CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS v FROM reports WHERE rn = 1 AND CAST(t AS DATE) = day),
b AS (
  SELECT CAST(t AS DATE) AS day, event_id, CAST(amount_raw * 0.000001 AS DECIMAL(38,6)) AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY i DESC, t DESC, amount_raw DESC) AS rn FROM r) WHERE rn = 1
)
SELECT day, count(a.event_id) AS first_count, CAST(coalesce(sum(a.v), 0) AS DECIMAL(38,6)) AS first_volume,
       count(b.event_id) AS current_count, CAST(coalesce(sum(b.v), 0) AS DECIMAL(38,6)) AS current_volume,
       count(*) FILTER (WHERE a.event_id IS NULL) AS added, count(*) FILTER (WHERE b.event_id IS NULL) AS dropped
FROM a FULL JOIN b USING (day, event_id) GROUP BY day
