-- The bars from 2023 with their filters, triggers and risk-based quantity.
SELECT *, if(atr > 0, floor(1000 / (2 * atr)), 1) AS size
FROM trend_filters
JOIN donchian_channels USING (ticker, trade_date)
JOIN vortex_indicator USING (ticker, trade_date)
JOIN true_range_atr USING (ticker, trade_date)
JOIN numbered_daily_bars USING (ticker, trade_date, true_range)
WHERE trade_date >= DATE '2023-01-01'
