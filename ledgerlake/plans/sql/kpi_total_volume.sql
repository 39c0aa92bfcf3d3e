-- Total token volume of the landing table.
SELECT CAST(CAST(sum(amount_raw) * 0.000001 AS DECIMAL(38,6)) AS DOUBLE) AS value FROM raw_transfers
