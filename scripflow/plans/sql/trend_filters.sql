-- The days on which the trend allows a long or a short.
WITH RECURSIVE smoothed AS (
    SELECT ticker, trade_date, n, 0::DOUBLE AS gain, 0::DOUBLE AS movement
    FROM numbered_daily_bars
    WHERE n = 1
    UNION ALL
    SELECT
        b.ticker, b.trade_date, b.n,
        gain + (greatest(close_price - close_before, 0) - gain) / least(s.n, 14),
        movement + (abs(close_price - close_before) - movement) / least(s.n, 14)
    FROM smoothed s JOIN numbered_daily_bars b ON b.ticker = s.ticker AND b.n = s.n + 1
)
SELECT
    ticker, trade_date, adx,
    if(n >= 15, 100 * gain / nullif(movement, 0), NULL) AS rsi,
    (adx > 20 + 1e-9 AND rsi > 50 + 1e-9 AND close_price > weekly_ema_200 + 1e-9) IS TRUE
        AS long_ok,
    (adx > 20 + 1e-9 AND rsi < 50 - 1e-9 AND close_price < ema_50 - 1e-9) IS TRUE AS short_ok
FROM smoothed JOIN dmi_adx USING (ticker, trade_date) JOIN ema_trend USING (ticker, trade_date)
