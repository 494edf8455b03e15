-- The 14-day relative strength index. Weights of 1/1, 1/2 ... 1/14 build the starting mean.
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT
        ticker, trade_date, row_number() OVER w - 1 AS n,
        close_price - lag(close_price) OVER w AS change
    FROM usable_prices
    WHERE close_price IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
), smoothed AS (
    SELECT ticker, trade_date, n, 0::DOUBLE AS gain, 0::DOUBLE AS loss FROM changes WHERE n = 0
    UNION ALL
    SELECT
        c.ticker, c.trade_date, c.n,
        gain + (greatest(change, 0) - gain) / least(c.n, 14),
        loss + (greatest(-change, 0) - loss) / least(c.n, 14)
    FROM smoothed s JOIN changes c ON c.ticker = s.ticker AND c.n = s.n + 1
)
SELECT ticker, trade_date, if(n >= 14, 100 * gain / nullif(gain + loss, 0), NULL) AS rsi
FROM smoothed
