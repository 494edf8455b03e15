-- The equity curves with each row's return; NULL on a first row and after an equity of 0.
SELECT *, equity / nullif(lag(equity) OVER w, 0) - 1 AS daily_return
FROM equity_curve
WINDOW w AS (PARTITION BY desk_id, side ORDER BY trade_date)
