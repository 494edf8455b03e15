-- The extremes of earlier bars, and the close's crossings of them.
WITH lines AS (
    SELECT
        *,
        if(n > 55, max(high_price) OVER (w ROWS BETWEEN 55 PRECEDING AND 1 PRECEDING), NULL)
            AS high_55,
        if(n > 20, max(high_price) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), NULL)
            AS high_20,
        if(n > 20, min(low_price) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), NULL) low_20
    FROM numbered_daily_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY n)
)
SELECT
    ticker, trade_date, high_55, high_20, low_20,
    (close_price > high_55 AND close_before <= lag(high_55) OVER days) IS TRUE AS breakout_up,
    (close_price < low_20 AND close_before >= lag(low_20) OVER days) IS TRUE AS breakout_down,
    (close_price > high_20 AND close_before <= lag(high_20) OVER days) IS TRUE AS exit_up
FROM lines
WINDOW days AS (PARTITION BY ticker ORDER BY n)
