-- Each intraday bar's trend filters, from the averages that had closed by its own close.
SELECT
    b.symbol, ts, d.period_end AS day_used, d.average AS daily_ema_50,
    w.period_end AS week_used, w.average AS weekly_ema_200,
    (adx > 20 + 1e-9 AND rsi > 50 + 1e-9 AND close_price > w.average + 1e-9) IS TRUE AS long_ok,
    (adx > 20 + 1e-9 AND rsi < 50 - 1e-9 AND close_price < d.average - 1e-9) IS TRUE AS short_ok
FROM (SELECT * FROM numbered_intraday_bars JOIN intraday_strength USING (symbol, ts)) b
ASOF LEFT JOIN (SELECT * FROM streamed_averages WHERE length = 50) d
    ON d.symbol = b.symbol AND ts + INTERVAL 15 MINUTE >= d.closed_at
ASOF LEFT JOIN (SELECT * FROM streamed_averages WHERE length = 200) w
    ON w.symbol = b.symbol AND ts + INTERVAL 15 MINUTE >= w.closed_at
