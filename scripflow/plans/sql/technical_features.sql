-- The panel with its target and the clipped features of the date before.
WITH lagged AS (
    SELECT
        ticker, trade_date, open_price, close_price, target,
        lag(rsi) OVER w AS rsi, lag(ma_5) OVER w AS ma_5, lag(ma_20) OVER w AS ma_20,
        lag([sign(x) * least(abs(x), 0.1) FOR x IN [open_return, ma_5_rel, ma_20_rel]]) OVER w
            AS move,
        lag(if(volatility > 0.5, 0.5, volatility)) OVER w AS volatility
    FROM price_panel
    JOIN forward_returns USING (ticker, trade_date)
    JOIN rolling_price_stats USING (ticker, trade_date)
    LEFT JOIN wilder_rsi USING (ticker, trade_date)
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT
    ticker, trade_date, open_price, close_price, target,
    move[1] AS return_1d, rsi, move[2] AS ma_5_rel, move[3] AS ma_20_rel, volatility, ma_5, ma_20,
    (return_1d + rsi + ma_5_rel + ma_20_rel + volatility) IS NOT NULL AS scorable,
    scorable AND target IS NOT NULL AS trainable
FROM lagged
