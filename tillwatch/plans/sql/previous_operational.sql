-- The valid, newest versions as the previous run saw them.
WITH transactions_raw AS (SELECT * FROM transactions_raw WHERE created_at < '2024-02-26')
SELECT * FROM $latest_versions WHERE is_valid
