-- The stocks priced above 20, with their quotes, growth and PEG.
WITH quotes AS (
    SELECT DISTINCT ON (ticker)
        ticker, [if(isfinite(x), x, NULL) FOR x IN [current_price, previous_close, mcap, beta]] AS q
    FROM market_quotes
    ORDER BY quoted_at DESC, quote_id DESC
), stocks AS (
    SELECT
        *,
        if(ends_with(symbol, '.NS'), symbol, symbol || '.NS') AS ticker,
        [if(x >= 0, 100 * (pow(x, 1 / 3) - 1), NULL) FOR x IN
         [profit_2024 / nullif(profit_2021, 0), sales_2024 / nullif(sales_2021, 0)]] AS cagr
    FROM screen_fields
)
SELECT
    symbol, coalesce(q[1], q[2], s.price) AS price, q[3] AS mcap, q[4] AS beta,
    coalesce(momentum, 0) AS momentum, coalesce(div_yield, 0) AS div_yield,
    cagr[1] AS profit_cagr, cagr[2] AS sales_cagr, pe / if(cagr[1] = 0, 0.1, cagr[1]) AS peg
FROM stocks s LEFT JOIN quotes USING (ticker) LEFT JOIN price_momentum USING (ticker)
WHERE coalesce(q[1], q[2], s.price) > 20
