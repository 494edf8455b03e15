-- The true range and its 14-day Wilder average.
WITH RECURSIVE smoothed AS (
    SELECT ticker, trade_date, n, true_range, true_range AS level
    FROM numbered_daily_bars
    WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.trade_date, b.n, b.true_range,
    level + (b.true_range - level) / least(b.n, 14)
    FROM smoothed s JOIN numbered_daily_bars b ON b.ticker = s.ticker AND b.n = s.n + 1
)
SELECT ticker, trade_date, true_range, if(n >= 14, level, NULL) AS atr
FROM smoothed
