-- Opens and closes of the watched, unblocked companies that have both.
SELECT symbol, trade_date, ticker, open_price, close_price
FROM (SELECT DISTINCT * FROM watchlist WHERE blocked IS NOT TRUE)
JOIN usable_prices ON ticker = coalesce(renamed_to, symbol) || '.NS'
WHERE trade_date >= DATE '2015-01-01' AND coalesce(open_price, close_price) IS NOT NULL
QUALIFY count(open_price) OVER (PARTITION BY symbol) > 0
    AND count(close_price) OVER (PARTITION BY symbol) > 0
