-- The stream's signals are the batch entries, with the filters' readings.
SELECT ticker, trade_date, mode, action, price, quantity, adx, rsi
FROM trend_entries JOIN trend_filters USING (ticker, trade_date)
