-- Each symbol's last usable trade, or price 0.
WITH trades AS (
    SELECT DISTINCT ON (symbol) *
    FROM ticks
    WHERE isfinite(price) AND price > 0
    ORDER BY ts DESC, tick_id DESC
)
SELECT symbol, coalesce(price, 0) AS price, ts, tick_id
FROM (SELECT DISTINCT symbol FROM ticks) LEFT JOIN trades USING (symbol)
