-- Latest same-ticker quote at or before each trade; equal-time quotes ranked by
-- loaded_at, bid, ask (greatest first, NULL lowest); trades without one keep NULLs.
WITH ranked AS (
    SELECT ticker, datetime, bid, ask,
           row_number() OVER (PARTITION BY ticker, datetime
                              ORDER BY loaded_at DESC NULLS LAST, bid DESC NULLS LAST, ask DESC NULLS LAST) AS rn
    FROM quotes
    WHERE ticker IS NOT NULL
), q AS (
    SELECT ticker, datetime, bid, ask FROM ranked WHERE rn = 1
)
SELECT t.type, t.id, t.ticker, t.datetime AS trade_datetime, t.price AS trade_price,
       t.volume AS trade_volume, q.datetime AS quote_datetime, q.bid, q.ask
FROM trades t
ASOF LEFT JOIN q ON t.ticker = q.ticker AND t.datetime >= q.datetime
