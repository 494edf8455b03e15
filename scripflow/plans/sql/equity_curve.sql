-- Each side's compounded equity and drawdown, until both sides of the desk are ruined.
WITH spans AS (
    SELECT desk_id, min(trade_date) AS first_date, max(coalesce(next_date, trade_date)) AS last_date
    FROM long_short_picks JOIN trading_dates USING (trade_date)
    GROUP BY desk_id
), grid AS (
    SELECT desk_id, unnest(['long', 'short']) AS side, trade_date, previous_date
    FROM spans JOIN trading_dates ON trade_date BETWEEN first_date AND last_date
), means AS (
    SELECT desk_id, side, trade_date AS previous_date, avg(net_return) AS mean
    FROM net_pick_returns
    GROUP BY ALL
), compounded AS (
    SELECT
        desk_id, side, trade_date,
        5e6 * product(1 + coalesce(mean, 0)) OVER (PARTITION BY desk_id, side ORDER BY trade_date)
            AS x
    FROM grid LEFT JOIN means USING (desk_id, side, previous_date)
), funded AS (
    SELECT
        *,
        min(if(x < 100, trade_date, DATE '9999-12-31')) OVER (PARTITION BY desk_id, side)
            AS ruined_on,
        if(trade_date > ruined_on, 0, x) AS equity
    FROM compounded
)
SELECT
    desk_id, side, trade_date, equity,
    equity / max(equity) OVER (PARTITION BY desk_id, side ORDER BY trade_date) - 1 AS drawdown
FROM funded
QUALIFY trade_date <= max(ruined_on) OVER (PARTITION BY desk_id)
