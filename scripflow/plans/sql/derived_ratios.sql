-- DuPont, solvency and growth ratios.
WITH companies AS (
    SELECT symbol, map_from_entries(list((feature, value))) AS f
    FROM company_fundamentals
    GROUP BY symbol
)
SELECT
    symbol,
    f['net_profit'] / nullif(f['sales'], 0) AS net_margin,
    f['sales'] / nullif(f['total_assets'], 0) AS asset_turnover,
    coalesce(f['equity_capital'], 0) + coalesce(f['reserves'], 0) AS equity,
    f['total_assets'] / nullif(equity, 0) AS leverage,
    net_margin * asset_turnover * leverage AS roe_dupont,
    f['op_profit'] / nullif(f['interest'], 0) AS interest_coverage,
    f['borrowings'] / nullif(f['total_assets'], 0) AS debt_to_assets,
    coalesce(f['net_profit_cagr_5'], f['net_profit_cagr_3'], f['net_profit_cagr_1']) AS growth_cagr,
    asset_turnover AS gross_profitability,
    if(map_contains(f, 'sales_cagr_5'), f['sales_cagr_5'], f['sales_cagr_3']) AS asset_growth
FROM companies
