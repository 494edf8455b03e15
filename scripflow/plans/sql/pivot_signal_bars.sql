-- Each intraday bar with its pivot signal: 1 to buy, -1 to sell, or 0.
WITH RECURSIVE smoothed AS (
    SELECT symbol, n, close_price AS level FROM numbered_intraday_bars WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.n, level + (close_price - level) * if(b.n <= 50, 1 / b.n, 2 / 51)
    FROM smoothed s JOIN numbered_intraday_bars b ON b.symbol = s.symbol AND b.n = s.n + 1
), gaps AS (
    SELECT *, close_price - resistance AS above, support - close_price AS below
    FROM numbered_intraday_bars JOIN smoothed USING (symbol, n) JOIN pivot_levels USING (symbol, ts)
)
SELECT
    symbol, ts, n,
    CASE
        WHEN n < 50 OR NOT in_session THEN 0
        WHEN above > 1e-9 AND lag(above) OVER w <= 1e-9 AND close_price - level > 1e-9 THEN 1
        WHEN below > 1e-9 AND lag(below) OVER w <= 1e-9 AND level - close_price > 1e-9 THEN -1
        ELSE 0
    END AS sign
FROM gaps
WINDOW w AS (PARTITION BY symbol ORDER BY n)
