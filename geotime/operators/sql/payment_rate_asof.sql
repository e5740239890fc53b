-- Latest USD rate at or before each payment; payments before every rate keep NULLs.
WITH usd AS (SELECT DISTINCT rate_time, rate_usd FROM fx_rates WHERE currency = 'USD')
SELECT p.transaction_id, p.transaction_time, p.amount_jpy, r.rate_time, r.rate_usd
FROM payments p
ASOF LEFT JOIN usd r ON p.transaction_time >= r.rate_time
