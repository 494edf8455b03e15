-- Each watched symbol in the vendor's and the broker's spelling, and which sources know it.
WITH spellings AS (
    SELECT DISTINCT
        symbol,
        coalesce(renamed_to, symbol) || if(ends_with(coalesce(renamed_to, symbol), '.NS'), '',
            '.NS')
            AS ticker,
        replace(replace(upper(symbol), 'NSE:', ''), 'BSE:', '') || '-EQ' AS trading_symbol
    FROM watchlist
)
SELECT
    *,
    ticker IN (SELECT ticker FROM daily_bars) AS has_bars,
    ticker IN (SELECT ticker FROM market_quotes) AS has_market_quote,
    trading_symbol IN (SELECT trading_symbol FROM broker_quotes) AS has_broker_quote
FROM spellings
