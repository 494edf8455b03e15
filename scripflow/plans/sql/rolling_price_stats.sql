-- Moving averages, the open's gap to them, and volatility.
WITH filled AS (
    SELECT *, last_value(close_price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date)
        AS c
    FROM price_panel
), changes AS (
    SELECT *, c / lag(c) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS change FROM filled
)
SELECT
    ticker, trade_date,
    if(count(close_price) OVER w5 = 5, avg(close_price) OVER w5, NULL) AS ma_5,
    if(count(close_price) OVER w20 = 20, avg(close_price) OVER w20, NULL) AS ma_20,
    open_price / ma_5 - 1 AS ma_5_rel,
    open_price / ma_20 - 1 AS ma_20_rel,
    if(count(change) OVER w20 = 20, stddev_samp(change) OVER w20, NULL) AS volatility
FROM changes
WINDOW w5 AS (PARTITION BY ticker ORDER BY trade_date ROWS 4 PRECEDING),
       w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
