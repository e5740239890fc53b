-- Trades whose latest quote differs from the latest one that had been loaded by then, per ticker and day at UTC+09:00.
WITH numbered AS (
    SELECT row_number() OVER () AS n, ticker, datetime FROM trades WHERE ticker IS NOT NULL
), ranked AS (
    SELECT t.n, q.datetime, q.bid, q.ask, q.loaded_at <= t.datetime AS loaded,
           row_number() OVER (PARTITION BY t.n, q.loaded_at <= t.datetime
                              ORDER BY q.datetime DESC, q.loaded_at DESC, q.bid DESC NULLS LAST, q.ask DESC NULLS LAST) AS place,
           row_number() OVER (PARTITION BY t.n
                              ORDER BY q.datetime DESC, q.loaded_at DESC, q.bid DESC NULLS LAST, q.ask DESC NULLS LAST) AS final_place
    FROM numbered t JOIN quotes q ON q.ticker = t.ticker AND q.datetime <= t.datetime
), compared AS (
    SELECT t.ticker, CAST((t.datetime AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS DATE) AS trade_date,
           f.n IS NOT NULL AS has_final, k.n IS NOT NULL AS has_known,
           (f.datetime, f.bid, f.ask) IS DISTINCT FROM (k.datetime, k.bid, k.ask) AS differs,
           (f.bid + f.ask) / 2 AS final_mid, (k.bid + k.ask) / 2 AS known_mid,
           coalesce(isfinite(f.bid) AND isfinite(f.ask) AND isfinite(k.bid) AND isfinite(k.ask), FALSE) AS priced
    FROM numbered t
    LEFT JOIN ranked f ON f.n = t.n AND f.final_place = 1
    LEFT JOIN ranked k ON k.n = t.n AND k.place = 1 AND k.loaded
)
SELECT ticker, trade_date, count(*) AS trade_count, count(*) FILTER (has_final AND NOT has_known) AS unknown_count,
       count(*) FILTER (has_known AND differs) AS changed_count,
       round(10000 * sum(abs(final_mid - known_mid)) FILTER (priced) / nullif(sum(known_mid) FILTER (priced), 0), 6) AS mid_shift_bp
FROM compared
GROUP BY ticker, trade_date
