-- Each complete intraday bar once, numbered within its symbol.
SELECT *, ts::DATE AS day, row_number() OVER w AS n, lag(close_price) OVER w AS close_before
FROM (SELECT DISTINCT * FROM intraday_bars)
WHERE isfinite(open_price + high_price + low_price + close_price)
  AND least(open_price, high_price, low_price, close_price) > 0
WINDOW w AS (PARTITION BY symbol ORDER BY ts)
