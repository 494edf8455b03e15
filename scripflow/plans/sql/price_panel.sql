-- Every priced ticker on every trading date.
WITH grid AS (
    SELECT ticker, unnest((SELECT list(trade_date) FROM trading_dates)) AS trade_date
    FROM usable_prices
    GROUP BY ticker
    HAVING count(open_price) > 0 AND count(close_price) > 0
)
SELECT *, coalesce(last_value(open_price IGNORE NULLS) OVER w, 0) AS filled_open
FROM grid LEFT JOIN usable_prices USING (ticker, trade_date)
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
