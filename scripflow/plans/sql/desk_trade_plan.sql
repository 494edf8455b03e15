-- The last date's picks as trades for the next weekday.
WITH moves AS (
    SELECT *, if(side = 'long', greatest(score, 0.001), least(score, -0.001)) AS move
    FROM long_short_picks JOIN usable_prices USING (ticker, trade_date)
    WHERE trade_date = (SELECT max(trade_date) FROM daily_bars) AND close_price IS NOT NULL
)
SELECT
    desk_id, side, ticker, position, score,
    trade_date + CASE isodow(trade_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS entry_date,
    close_price AS reference_price,
    close_price * (1 + move) AS target_price,
    close_price * (1 - move / 2) AS stop_price
FROM moves
