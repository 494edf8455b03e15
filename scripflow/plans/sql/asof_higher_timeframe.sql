-- The daily and weekly averages that had closed by each intraday bar's close.
WITH closed AS (
    SELECT *, period_end + TIME '15:30' AS closed_at FROM exponential_averages
)
SELECT
    symbol, ts, close_price, d.period_end AS day_used, d.average AS daily_ema_50,
    w.period_end AS week_used, w.average AS weekly_ema_200
FROM numbered_intraday_bars
ASOF LEFT JOIN (SELECT * FROM closed WHERE length = 50) d
    ON d.ticker = symbol || '.NS' AND ts + INTERVAL 15 MINUTE >= d.closed_at
ASOF LEFT JOIN (SELECT * FROM closed WHERE length = 200) w
    ON w.ticker = symbol || '.NS' AND ts + INTERVAL 15 MINUTE >= w.closed_at
