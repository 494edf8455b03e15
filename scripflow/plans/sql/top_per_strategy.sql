-- The five best stocks of each screen.
WITH scores AS (
    SELECT
        symbol, unnest(['momentum', 'quality', 'value']) AS strategy,
        unnest([momentum_score, quality_score, value_score]) AS score
    FROM screen_scores
)
SELECT
    strategy,
    (row_number() OVER (PARTITION BY strategy ORDER BY round(score, 9) DESC, symbol))::INT
        AS position,
    symbol, c.price, pe, roce, score
FROM scores JOIN screen_candidates c USING (symbol) JOIN screen_fields USING (symbol)
QUALIFY position <= 5
