-- One row per transaction id (redeliveries are identical) with its latest
-- earlier-or-equal USD rate.
WITH usd AS (SELECT DISTINCT rate_time, rate_usd FROM fx_rates WHERE currency = 'USD'),
once AS (SELECT DISTINCT transaction_id, transaction_time, amount_jpy FROM payments)
SELECT p.transaction_id, p.transaction_time, r.rate_usd
FROM once p
ASOF LEFT JOIN usd r ON p.transaction_time >= r.rate_time
