-- Debt to equity and the current ratio.
SELECT symbol, latest_year, debt_to_equity, current_ratio
FROM calculated_ratios
