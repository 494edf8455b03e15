-- Each complete daily bar once, numbered within its ticker, with its moves since the bar before.
SELECT
    *,
    row_number() OVER w AS n,
    lag(high_price) OVER w AS high_before,
    lag(low_price) OVER w AS low_before,
    lag(close_price) OVER w AS close_before,
    greatest(high_price - low_price, abs(high_price - close_before), abs(low_price - close_before))
        AS true_range
FROM (SELECT DISTINCT * FROM daily_bars)
WHERE isfinite(open_price + high_price + low_price + close_price)
  AND least(open_price, high_price, low_price, close_price) > 0
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
