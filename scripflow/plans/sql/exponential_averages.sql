-- The 50-day and 200-week averages, each dated by the day or Friday that closes its period.
WITH RECURSIVE closes AS (
    SELECT ticker, 50 AS length, trade_date AS period_end, close_price FROM numbered_daily_bars
    UNION ALL
    SELECT
        ticker, 200, trade_date + ((12 - isodow(trade_date)) % 7)::INT AS friday,
        arg_max(close_price, trade_date)
    FROM numbered_daily_bars
    GROUP BY ticker, friday
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker, length ORDER BY period_end) AS n FROM closes
), smoothed AS (
    SELECT ticker, length, period_end, n, close_price AS level FROM numbered WHERE n = 1
    UNION ALL
    SELECT
        c.ticker, c.length, c.period_end, c.n,
        level + (close_price - level) * if(c.n <= c.length, 1 / c.n, 2 / (c.length + 1))
    FROM smoothed s JOIN numbered c ON c.ticker = s.ticker AND c.length = s.length AND c.n = s.n + 1
)
SELECT ticker, length, period_end, if(n >= length, level, NULL) AS average
FROM smoothed
