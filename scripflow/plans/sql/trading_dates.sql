-- The trading calendar, each date with its neighbours.
SELECT trade_date, lag(trade_date) OVER w AS previous_date, lead(trade_date) OVER w AS next_date
FROM (SELECT DISTINCT trade_date FROM daily_bars)
WINDOW w AS (ORDER BY trade_date)
