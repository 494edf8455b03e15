-- The three screens as weighted percentile ranks.
WITH inputs AS (
    SELECT
        symbol, pe, roce, roe, opm, debt_to_equity, interest_coverage, c.div_yield,
        round(momentum, 9) AS momentum, round(profit_cagr, 9) AS profit_cagr,
        round(sales_cagr, 9) AS sales_cagr, round(peg, 9) AS peg
    FROM screen_candidates c JOIN screen_fields USING (symbol)
), ranks AS (
    SELECT
        symbol, name,
        (rank() OVER (PARTITION BY name ORDER BY x)
            + (count(*) OVER (PARTITION BY name, x) - 1) / 2)
            / count(*) OVER (PARTITION BY name) AS share
    FROM inputs UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE (symbol))))
)
SELECT
    symbol,
    0.3 * coalesce(r['profit_cagr'], 0.5) + 0.3 * coalesce(r['sales_cagr'], 0.5)
        + 0.2 * coalesce(r['roce'], 0.5) + 0.2 * coalesce(r['momentum'], 0.5) AS momentum_score,
    0.3 * coalesce(r['roce'], 0) + 0.2 * coalesce(r['roe'], 0) + 0.2 * coalesce(r['opm'], 0)
        + 0.2 * (1 - coalesce(r['debt_to_equity'], 0.5))
        + 0.1 * coalesce(r['interest_coverage'], 0.5) AS quality_score,
    0.4 * (1 - coalesce(r['pe'], 1)) + 0.3 * (1 - coalesce(r['peg'], 1))
        + 0.3 * coalesce(r['div_yield'], 0) AS value_score
FROM (SELECT symbol, map_from_entries(list((name, share))) AS r FROM ranks GROUP BY symbol)
