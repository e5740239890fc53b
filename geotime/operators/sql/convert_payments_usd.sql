-- Dollar amount of each payment at its as-of USD rate, in exact integer cents,
-- rounded half away from zero.
WITH usd AS (SELECT DISTINCT rate_time, rate_usd FROM fx_rates WHERE currency = 'USD'),
m AS (
    SELECT p.transaction_id, p.transaction_time, r.rate_time AS rate_timestamp, r.rate_usd, p.amount_jpy,
           CAST(p.amount_jpy AS HUGEINT) * 10000 AS num,
           CAST(round(r.rate_usd * 100) AS HUGEINT) AS den
    FROM payments p
    ASOF LEFT JOIN usd r ON p.transaction_time >= r.rate_time
)
SELECT transaction_id, transaction_time, rate_timestamp, rate_usd, amount_jpy,
       CAST(CAST(sign(num) * ((abs(num) * 2 + den) // (2 * den)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2))
           AS amount_usd
FROM m
