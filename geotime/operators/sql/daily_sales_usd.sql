-- Daily revenue of distinct sales; each is converted in exact integer cents, rounded half away from zero.
WITH usd AS (SELECT DISTINCT rate_time, rate_usd FROM fx_rates WHERE currency = 'USD'),
sales AS (SELECT DISTINCT transaction_id, transaction_time, amount_jpy FROM payments),
m AS (
    SELECT s.transaction_time, s.amount_jpy, r.rate_time,
           CAST(s.amount_jpy AS HUGEINT) * 10000 AS num, CAST(round(r.rate_usd * 100) AS HUGEINT) AS den
    FROM sales s
    ASOF LEFT JOIN usd r ON s.transaction_time >= r.rate_time
)
SELECT CAST(transaction_time AS DATE) AS sale_date, count(*) AS sale_count,
       CAST(coalesce(sum(amount_jpy), 0) AS DECIMAL(38, 0)) AS revenue_jpy,
       CAST(CAST(coalesce(sum(sign(num) * ((abs(num) * 2 + den) // (2 * den))), 0) AS DECIMAL(36, 0)) * 0.01 AS DECIMAL(38, 2)) AS revenue_usd,
       count(*) FILTER (amount_jpy IS NOT NULL AND rate_time IS NULL) AS unconverted_count
FROM m
GROUP BY ALL
