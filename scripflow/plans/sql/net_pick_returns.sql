-- Each pick's clipped one-day return, before and after costs.
WITH changes AS (
    SELECT
        desk_id, p.trade_date, side, p.ticker,
        if(a.open_price IS NULL, NULL, coalesce(b.open_price / a.open_price - 1, 0)) AS change,
        sign(change) * least(abs(change), 0.1) AS r
    FROM long_short_picks p
    JOIN trading_dates d ON d.trade_date = p.trade_date AND next_date IS NOT NULL
    LEFT JOIN usable_prices a ON a.ticker = p.ticker AND a.trade_date = p.trade_date
    LEFT JOIN usable_prices b ON b.ticker = p.ticker AND b.trade_date = next_date
)
SELECT
    desk_id, trade_date, side, ticker, r AS gross_return,
    if(side = 'long',
       coalesce((1 + r) * 0.9995 * 0.9995 - 1.0005 * 1.0005, -1.001),
       coalesce(0.999 - (1 + r) * 1.001, -1)) AS net_return
FROM changes
