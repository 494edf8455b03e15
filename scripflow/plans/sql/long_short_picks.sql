-- Each desk's ten highest and ten lowest scores of a day, less the tickers not yet listed.
WITH sides AS (
    SELECT *, unnest(['long', 'short']) AS side
    FROM (SELECT DISTINCT * FROM desk_scores) SEMI JOIN trading_dates USING (trade_date)
    WHERE isfinite(score)
), ranked AS (
    SELECT
        desk_id, trade_date, side, ticker,
        (row_number() OVER (
            PARTITION BY desk_id, trade_date, side
            ORDER BY if(side = 'long', -score, score), ticker))::INT AS position,
        score
    FROM sides
)
SELECT *
FROM ranked r
WHERE position <= 10 AND trade_date >= (
    SELECT min(trade_date) FROM usable_prices p WHERE p.ticker = r.ticker AND open_price IS NOT NULL
)
