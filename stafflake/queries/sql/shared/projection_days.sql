-- The two days whose difference the projection repeats.
SELECT unnest([DATE '2024-09-24', DATE '2025-09-24']) AS day
