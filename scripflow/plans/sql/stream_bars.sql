-- 15-minute bars of the distinct ticks that are priced and arrived in time.
SELECT
    symbol, time_bucket(INTERVAL 15 MINUTE, ts) AS bar_start,
    first(price ORDER BY ts, tick_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY ts, tick_id) AS close_price, count(*) AS tick_count
FROM (SELECT DISTINCT * FROM ticks)
WHERE isfinite(price) AND price > 0 AND received_at <= ts + INTERVAL 10 MINUTE
GROUP BY symbol, bar_start
