-- The directional indicators and their smoothed index.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT
        ticker, trade_date, n - 1 AS n, true_range,
        high_price - high_before AS up, low_before - low_price AS down
    FROM numbered_daily_bars
), smoothed AS (
    SELECT ticker, trade_date, n, 0::DOUBLE AS span, 0::DOUBLE AS rise, 0::DOUBLE AS fall
    FROM moves
    WHERE n = 0
    UNION ALL
    SELECT
        m.ticker, m.trade_date, m.n,
        span + (true_range - span) / least(m.n, 14),
        rise + (if(up > down AND up > 0, up, 0) - rise) / least(m.n, 14),
        fall + (if(down > up AND down > 0, down, 0) - fall) / least(m.n, 14)
    FROM smoothed s JOIN moves m ON m.ticker = s.ticker AND m.n = s.n + 1
), directions AS MATERIALIZED (
    SELECT
        ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS k,
        100 * rise / span AS plus_di, 100 * fall / span AS minus_di,
        coalesce(100 * abs(plus_di - minus_di) / nullif(plus_di + minus_di, 0), 0) AS dx
    FROM smoothed
    WHERE n >= 14 AND span > 0
), strength AS (
    SELECT ticker, k, dx AS level FROM directions WHERE k = 1
    UNION ALL
    SELECT d.ticker, d.k, level + (dx - level) / least(d.k, 14)
    FROM strength s JOIN directions d ON d.ticker = s.ticker AND d.k = s.k + 1
)
SELECT ticker, trade_date, plus_di, minus_di, if(k >= 14, level, NULL) AS adx
FROM moves LEFT JOIN directions USING (ticker, trade_date) LEFT JOIN strength USING (ticker, k)
