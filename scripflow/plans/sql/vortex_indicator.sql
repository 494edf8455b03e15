-- The two vortex lines and their crossings.
WITH lines AS (
    SELECT
        ticker, trade_date,
        if(n >= 15, nullif(sum(true_range) OVER w, 0), NULL) AS span,
        sum(abs(high_price - low_before)) OVER w / span AS vi_plus,
        sum(abs(low_price - high_before)) OVER w / span AS vi_minus,
        vi_plus - vi_minus AS gap
    FROM numbered_daily_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING)
)
SELECT
    ticker, trade_date, vi_plus, vi_minus,
    (gap > 1e-9 AND lag(gap) OVER days <= 1e-9) IS TRUE AS cross_up,
    (gap < -1e-9 AND lag(gap) OVER days >= -1e-9) IS TRUE AS cross_down
FROM lines
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
