-- Each daily bar with its 50-day average and the 200-week average of the last finished week.
SELECT b.ticker, trade_date, close_price, d.average AS ema_50, w.average AS weekly_ema_200
FROM numbered_daily_bars b
JOIN exponential_averages d ON d.length = 50 AND d.ticker = b.ticker AND d.period_end = trade_date
ASOF LEFT JOIN (SELECT * FROM exponential_averages WHERE length = 200) w
    ON w.ticker = b.ticker AND trade_date >= w.period_end
