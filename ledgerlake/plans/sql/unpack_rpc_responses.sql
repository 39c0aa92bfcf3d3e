-- Outcome of each recorded fetch attempt and the logs it returned when ok.
WITH o AS (
  SELECT range_id,
         CASE WHEN status_code IS NULL THEN 'transport'
              WHEN error IS NULL THEN 'ok'
              WHEN json_valid(error) AND json_type(CAST(error AS JSON)) = 'OBJECT'
                   AND list_contains(json_keys(CAST(error AS JSON)), 'error') THEN 'rpc_error'
              WHEN json_valid(error) AND json_type(CAST(error AS JSON)) = 'OBJECT' THEN 'bad_result'
              ELSE 'invalid_json' END AS outcome
  FROM fetch_ranges
), n AS (SELECT range_id, count(*) AS logs FROM chain_logs GROUP BY 1)
SELECT o.range_id, o.outcome, CASE WHEN o.outcome = 'ok' THEN coalesce(n.logs, 0) ELSE 0 END AS logs
FROM o LEFT JOIN n USING (range_id)
