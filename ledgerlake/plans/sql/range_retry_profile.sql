-- Per feed and attempt number: attempts, successes and the success share.
SELECT feed, attempt, count(*) AS attempts, count(*) FILTER (WHERE error IS NULL) AS succeeded,
       CAST(count(*) FILTER (WHERE error IS NULL) AS DOUBLE) / count(*) AS success_share
FROM fetch_ranges GROUP BY 1, 2
