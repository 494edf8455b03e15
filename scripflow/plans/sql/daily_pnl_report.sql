-- Each day's return as a number and as text, with the positions opened.
WITH opened AS (
    SELECT
        desk_id, side, trade_date,
        string_agg(ticker, ', ' ORDER BY if(side = 'long', position, -position)) AS tickers
    FROM long_short_picks
    GROUP BY ALL
)
SELECT
    desk_id, side, trade_date, daily_return,
    if(daily_return < -1e-12, 'loss', 'gain') AS direction,
    if(direction = 'loss', '-', '') || format('{:,.2f}%', abs(100 * daily_return)) AS return_text,
    if(equity < 100 OR tickers IS NULL, 'None', tickers) AS new_positions
FROM equity_returns LEFT JOIN opened USING (desk_id, side, trade_date)
WHERE daily_return IS NOT NULL
