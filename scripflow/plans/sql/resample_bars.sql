-- Daily and weekly bars.
WITH periods AS (
    SELECT
        *, unnest(['day', 'week']) AS timeframe,
        unnest([day, day + ((12 - isodow(day)) % 7)::INT]) AS period_end
    FROM numbered_intraday_bars
)
SELECT
    symbol, timeframe, period_end, arg_min(open_price, ts) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, ts) AS close_price, count(*) AS bars
FROM periods
GROUP BY symbol, timeframe, period_end
