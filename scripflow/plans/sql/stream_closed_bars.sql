-- The bars that ended over ten minutes before the latest usable tick.
SELECT *
FROM stream_bars
WHERE bar_start + INTERVAL '25 minutes 1 second' <= (
    SELECT max(ts)
    FROM ticks
    WHERE isfinite(price) AND price > 0 AND received_at <= ts + INTERVAL 10 MINUTE
)
