-- How each signal's trade would end, and the chain of those that are taken.
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT
        s.symbol, sign, b.n AS entry_bar, b.ts AS entry_ts, b.open_price AS entry_price,
        row_number() OVER (PARTITION BY s.symbol ORDER BY s.n) AS k
    FROM pivot_signal_bars s JOIN numbered_intraday_bars b ON b.symbol = s.symbol AND b.n = s.n + 1
    WHERE sign != 0
), later_bars AS (
    SELECT
        e.*, b.n, b.ts, b.close_price,
        e.entry_price - e.sign * 0.0075::DOUBLE * close_before AS stop,
        e.entry_price + e.sign * 0.015::DOUBLE * close_before AS target,
        e.sign * (if(e.sign > 0, low_price, high_price) - stop) <= 1e-9 AS stopped,
        e.sign * (target - if(e.sign > 0, high_price, low_price)) <= 1e-9 AS reached,
        CASE
            WHEN o.sign = -e.sign THEN {'reason': 'reversal', 'price': open_price}
            WHEN NOT (stopped OR reached) THEN NULL
            WHEN e.sign * (open_price - stop) <= 1e-9 THEN {'reason': 'stop', 'price': open_price}
            WHEN e.sign * (target - open_price) <= 1e-9
                THEN {'reason': 'target', 'price': open_price}
            WHEN stopped THEN {'reason': 'stop', 'price': stop}
            ELSE {'reason': 'target', 'price': target}
        END AS ending
    FROM entries e
    JOIN numbered_intraday_bars b ON b.symbol = e.symbol AND b.n >= e.entry_bar
    LEFT JOIN entries o ON o.symbol = b.symbol AND o.entry_bar = b.n
), trades AS MATERIALIZED (
    SELECT
        symbol, k, sign, entry_bar, entry_ts, entry_price,
        coalesce(min(n) FILTER (ending IS NOT NULL), max(n)) AS exit_bar,
        min(ts) FILTER (ending IS NOT NULL) AS exit_ts,
        coalesce(arg_min(ending.price, n), arg_max(close_price, n)) AS exit_price,
        coalesce(arg_min(ending.reason, n), 'open') AS exit_reason
    FROM later_bars
    GROUP BY ALL
), chain AS (
    SELECT symbol, k, true AS taken, sign AS held, exit_bar AS held_until FROM trades WHERE k = 1
    UNION ALL
    SELECT
        t.symbol, t.k, sign != held OR entry_bar > held_until AS takes, sign,
        if(takes, exit_bar, held_until)
    FROM chain c JOIN trades t ON t.symbol = c.symbol AND t.k = c.k + 1
)
SELECT
    symbol, entry_ts, if(sign > 0, 'long', 'short') AS side, entry_price, exit_ts, exit_price,
    exit_reason, 50 * sign * (exit_price - entry_price) AS profit,
    100000 + sum(profit) OVER (PARTITION BY symbol ORDER BY k) AS equity
FROM trades JOIN chain USING (symbol, k)
WHERE taken
