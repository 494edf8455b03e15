-- Every feature of the universe, clipped to its 1st and 99th percentiles.
WITH bounds AS (
    SELECT feature, quantile_cont(value, 0.01) AS low, quantile_cont(value, 0.99) AS high
    FROM universe_features
    GROUP BY feature
    HAVING count(value) > 0
)
SELECT
    symbol, feature, u.value AS raw_value,
    if(u.value IS NULL OR low = high, u.value, least(greatest(u.value, low), high)) AS value
FROM universe_features u JOIN bounds USING (feature)
