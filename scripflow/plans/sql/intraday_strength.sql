-- ADX and RSI, counted in intraday bars.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT
        symbol, ts, n - 1 AS n, close_price - close_before AS change,
        high_price - lag(high_price) OVER w AS up, lag(low_price) OVER w - low_price AS down,
        greatest(
            high_price - low_price, abs(high_price - close_before), abs(low_price - close_before)
        ) AS true_range
    FROM numbered_intraday_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), smoothed(symbol, ts, n, span, rise, fall, gain, movement) AS (
    SELECT symbol, ts, n, 0e0, 0e0, 0e0, 0e0, 0e0 FROM moves WHERE n = 0
    UNION ALL
    SELECT
        m.symbol, m.ts, m.n,
        span + (true_range - span) / least(m.n, 14),
        rise + (if(up > down AND up > 0, up, 0) - rise) / least(m.n, 14),
        fall + (if(down > up AND down > 0, down, 0) - fall) / least(m.n, 14),
        gain + (greatest(change, 0) - gain) / least(m.n, 14),
        movement + (abs(change) - movement) / least(m.n, 14)
    FROM smoothed s JOIN moves m ON m.symbol = s.symbol AND m.n = s.n + 1
), directions AS MATERIALIZED (
    SELECT
        symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k,
        coalesce(100 * abs(rise - fall) / nullif(rise + fall, 0), 0) AS dx
    FROM smoothed
    WHERE n >= 14 AND span > 0
), strength AS (
    SELECT symbol, k, dx AS level FROM directions WHERE k = 1
    UNION ALL
    SELECT d.symbol, d.k, level + (dx - level) / least(d.k, 14)
    FROM strength s JOIN directions d ON d.symbol = s.symbol AND d.k = s.k + 1
)
SELECT
    symbol, ts, if(k >= 14, level, NULL) AS adx,
    if(n >= 14, 100 * gain / nullif(movement, 0), NULL) AS rsi
FROM smoothed LEFT JOIN directions USING (symbol, ts) LEFT JOIN strength USING (symbol, k)
