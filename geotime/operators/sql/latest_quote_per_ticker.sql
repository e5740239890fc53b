-- The most recent quote per ticker; ties by loaded_at, bid, ask (greatest, NULL lowest).
SELECT ticker, id, datetime, bid, ask, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker
                                 ORDER BY datetime DESC, loaded_at DESC NULLS LAST,
                                          bid DESC NULLS LAST, ask DESC NULLS LAST) AS rn
    FROM quotes WHERE ticker IS NOT NULL
)
WHERE rn = 1
