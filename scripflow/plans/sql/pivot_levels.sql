-- Each intraday bar with the levels of its symbol's previous day.
SELECT
    b.symbol, ts,
    (d.high_price + d.low_price + d.close_price) / 3 AS pivot_price,
    2 * pivot_price - d.low_price AS resistance,
    2 * pivot_price - d.high_price AS support,
    ts::TIME >= TIME '09:15' AND ts::TIME < TIME '15:00' AS in_session
FROM numbered_intraday_bars b
ASOF LEFT JOIN (SELECT * FROM resample_bars WHERE timeframe = 'day') d
    ON d.symbol = b.symbol AND b.day > d.period_end
