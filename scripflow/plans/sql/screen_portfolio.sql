-- The ten best picks, each stock under the first strategy that picked it.
WITH first_picks AS (
    SELECT DISTINCT ON (symbol) *
    FROM top_per_strategy
    ORDER BY list_position(['momentum', 'quality', 'value'], strategy)
)
SELECT
    symbol, (row_number() OVER (ORDER BY round(score, 9) DESC, symbol))::INT AS position,
    strategy, price, score
FROM first_picks
ORDER BY 2
LIMIT 10
