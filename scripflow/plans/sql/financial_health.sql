-- A health score from interest coverage and debt.
SELECT
    r.symbol, interest_coverage, value / nullif(equity, 0) AS debt_to_equity, debt_to_assets,
    ln(1 + least(greatest(coalesce(interest_coverage, 1), 0.1), 1000))
        - ln(1 + least(greatest(coalesce(debt_to_equity, 0), 0), 10))
        - ln(1 + least(greatest(coalesce(debt_to_assets, 0), 0), 2)) AS health_score
FROM derived_ratios r
LEFT JOIN company_fundamentals f ON f.symbol = r.symbol AND feature = 'borrowings'
