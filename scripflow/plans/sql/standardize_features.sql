-- The headline figures clipped, filled with medians and scaled to unit variance.
WITH bounds AS (
    SELECT fact_key, quantile_cont(num_value, 0.01) AS low, quantile_cont(num_value, 0.99) AS high
    FROM distinct_facts
    WHERE NOT contains(fact_key, '(')
    GROUP BY fact_key
    HAVING 2 * count(num_value) >= (SELECT count(*) FROM company_figures)
), clipped AS (
    SELECT
        symbol, fact_key AS feature, num_value IS NULL AS imputed,
        if(imputed OR low = high, num_value, least(greatest(num_value, low), high)) AS value
    FROM (SELECT symbol, bounds.* FROM company_figures, bounds)
    LEFT JOIN distinct_facts USING (symbol, fact_key)
), filled AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY feature)) AS x FROM clipped
)
SELECT
    symbol, feature, x AS filled_value, imputed,
    coalesce((x - avg(x) OVER peers) / nullif(stddev_pop(x) OVER peers, 0), 0) AS z
FROM filled
WINDOW peers AS (PARTITION BY feature)
