-- Rows of the landing table.
SELECT count(*) AS value FROM raw_transfers
