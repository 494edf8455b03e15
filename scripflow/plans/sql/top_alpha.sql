-- The fifteen best stocks, with the quality breakdown of the first five.
SELECT
    symbol, position::INT AS position,
    round(alpha, 3) AS alpha,
    round(quality_score, 3) AS quality_score,
    round(value_score, 3) AS value_score,
    round(momentum_score, 3) AS momentum_score,
    warnings,
    if(position <= 5, round(profitability, 3), NULL) AS profitability,
    if(position <= 5, round(safety, 3), NULL) AS safety,
    if(position <= 5, round(growth, 3), NULL) AS growth,
    if(position <= 5, round(earnings, 3), NULL) AS earnings
FROM alpha_ranking JOIN quality_factors USING (symbol)
WHERE position <= 15
