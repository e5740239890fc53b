-- Volume-weighted gap to the mid-price and spread, per ticker and day at UTC+09:00.
WITH ranked AS (
    SELECT ticker, datetime, bid, ask,
           row_number() OVER (PARTITION BY ticker, datetime
                              ORDER BY loaded_at DESC NULLS LAST, bid DESC NULLS LAST, ask DESC NULLS LAST) AS rn
    FROM quotes
    WHERE ticker IS NOT NULL
), matched AS (
    SELECT t.ticker, CAST((t.datetime AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS DATE) AS trade_date, t.volume, t.price,
           q.ask - q.bid AS spread, (q.bid + q.ask) / 2 AS mid,
           coalesce(isfinite(t.price) AND isfinite(q.bid) AND isfinite(q.ask), FALSE) AS priced
    FROM trades t
    ASOF LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) q ON t.ticker = q.ticker AND t.datetime >= q.datetime
    WHERE t.ticker IS NOT NULL
)
SELECT ticker, trade_date, count(*) AS trade_count, CAST(sum(volume) AS DECIMAL(38, 0)) AS total_volume,
       count(*) FILTER (priced) AS priced_trades,
       round(10000 * sum(volume * abs(price - mid)) FILTER (priced) / nullif(sum(volume * mid) FILTER (priced), 0), 6) AS mid_gap_bp,
       round(10000 * sum(volume * spread) FILTER (priced) / nullif(sum(volume * mid) FILTER (priced), 0), 6) AS spread_bp
FROM matched
GROUP BY ticker, trade_date
