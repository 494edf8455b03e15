-- The change in close over the twelve months up to the table's last date.
WITH recent AS (
    SELECT DISTINCT ticker, trade_date, close_price
    FROM daily_bars
    WHERE isfinite(close_price) AND close_price > 0
      AND trade_date > (SELECT max(trade_date) - INTERVAL 12 MONTH FROM daily_bars)
)
SELECT
    ticker, count(trade_date) AS closes, min(trade_date) AS first_date,
    max(trade_date) AS last_date,
    coalesce(arg_max(close_price, trade_date) / arg_min(close_price, trade_date) - 1, 0) AS momentum
FROM (SELECT DISTINCT ticker FROM daily_bars) LEFT JOIN recent USING (ticker)
GROUP BY ticker
