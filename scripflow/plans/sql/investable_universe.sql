-- The companies that have core data and are not blocked, large enough and solvent.
WITH with_core_data AS (
    SELECT
        symbol,
        max(value) FILTER (feature = 'market_cap') AS market_cap,
        max(value) FILTER (feature = 'sales') AS sales,
        max(value) FILTER (feature = 'roce') AS roce
    FROM company_fundamentals
    WHERE symbol NOT IN (SELECT symbol FROM watchlist WHERE blocked)
    GROUP BY symbol
    HAVING NOT bool_or(feature = 'market_cap' AND value IS NULL)
       AND NOT bool_or(feature = 'sales' AND coalesce(value, 0) <= 0)
       AND (bool_or(value IS NOT NULL) FILTER (feature IN ('market_cap', 'price', 'pe', 'roce')))
           IS NOT FALSE
)
SELECT symbol, market_cap, sales, interest_coverage, roce
FROM with_core_data JOIN derived_ratios USING (symbol)
WHERE (market_cap >= (SELECT quantile_cont(market_cap, 0.1) FROM with_core_data)) IS NOT FALSE
  AND (interest_coverage > 0.5) IS NOT FALSE
  AND (roce > -10) IS NOT FALSE
