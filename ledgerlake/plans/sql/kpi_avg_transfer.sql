-- Raw volume over rows, in token units.
SELECT CAST(sum(amount_raw) AS DOUBLE) / count(*) / 1000000.0 AS value FROM raw_transfers
