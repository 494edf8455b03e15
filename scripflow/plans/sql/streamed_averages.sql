-- The 50-day and 200-week averages over a symbol's stored days and then those of its intraday bars.
WITH RECURSIVE first_days AS (
    SELECT symbol, min(day) AS first_day FROM numbered_intraday_bars GROUP BY symbol
), days AS (
    SELECT symbol, trade_date AS day, close_price
    FROM first_days JOIN numbered_daily_bars ON ticker = symbol || '.NS' AND trade_date < first_day
    UNION ALL
    SELECT symbol, day, arg_max(close_price, ts)
    FROM numbered_intraday_bars
    WHERE ts::TIME <= TIME '15:15'
    GROUP BY symbol, day
), closes AS (
    SELECT symbol, 50 AS length, day AS period_end, close_price FROM days
    UNION ALL
    SELECT symbol, 200, day + ((12 - isodow(day)) % 7)::INT AS friday, arg_max(close_price, day)
    FROM days
    GROUP BY symbol, friday
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol, length ORDER BY period_end) AS n FROM closes
), smoothed AS (
    SELECT symbol, length, period_end, n, close_price AS level FROM numbered WHERE n = 1
    UNION ALL
    SELECT
        c.symbol, c.length, c.period_end, c.n,
        level + (close_price - level) * if(c.n <= c.length, 1 / c.n, 2 / (c.length + 1))
    FROM smoothed s JOIN numbered c ON c.symbol = s.symbol AND c.length = s.length AND c.n = s.n + 1
)
SELECT
    symbol, length, period_end, period_end + TIME '15:30' AS closed_at,
    if(n >= length, level, NULL) AS average
FROM smoothed
