-- Filtered breakout and vortex entries.
WITH triggers AS (
    SELECT
        *, unnest(['breakout', 'vortex']) AS mode,
        unnest([breakout_up, cross_up]) AS up, unnest([breakout_down, cross_down]) AS down
    FROM sized_trend_bars
)
SELECT
    ticker, trade_date, mode, if(long_ok, 'buy', 'sell') AS action,
    close_price AS price, atr, size::BIGINT AS quantity
FROM triggers
WHERE long_ok AND up OR short_ok AND down
