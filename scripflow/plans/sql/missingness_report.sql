-- The five most incomplete features among those that at least half of the universe has.
WITH gaps AS (
    SELECT
        feature, count(*) - count(value) AS missing, count(*) AS stocks,
        (count(*) OVER ())::INT AS features
    FROM universe_features
    GROUP BY feature
)
SELECT
    feature, (row_number() OVER (ORDER BY missing DESC, feature))::INT AS position,
    missing, 100 * missing / stocks AS missing_percent, stocks, features
FROM gaps
WHERE missing_percent > 0 AND missing_percent <= 50
QUALIFY position <= 5
