-- Per source: rows read, rows with the required type, id and time, and the rest.
SELECT 'trades' AS source, count(*) AS rows_in,
       count(*) FILTER (WHERE type IS NOT NULL AND id IS NOT NULL AND datetime IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE type IS NULL OR id IS NULL OR datetime IS NULL) AS rows_rejected
FROM trades
UNION ALL
SELECT 'quotes', count(*),
       count(*) FILTER (WHERE type IS NOT NULL AND id IS NOT NULL AND datetime IS NOT NULL),
       count(*) FILTER (WHERE type IS NULL OR id IS NULL OR datetime IS NULL)
FROM quotes
