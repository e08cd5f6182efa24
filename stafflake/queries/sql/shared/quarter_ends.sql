-- The last days of the reported quarters, and of the one before them.
SELECT CAST(range AS DATE) - 1 AS day
FROM range(DATE '2017-01-01', DATE '2025-08-01', INTERVAL 3 MONTH)
