-- Each daily bar once, with NULL for an open or close that is not finite and positive.
SELECT DISTINCT
    ticker, trade_date,
    if(isfinite(open_price) AND open_price > 0, open_price, NULL) AS open_price,
    if(isfinite(close_price) AND close_price > 0, close_price, NULL) AS close_price
FROM daily_bars
