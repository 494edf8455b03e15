-- The variation of each quarterly series, and its growth on the year before.
WITH histories AS (
    SELECT
        symbol, metric, count(*)::INT AS points, list(value) FILTER (value > 0) AS positive,
        list(value ORDER BY period DESC) AS v, list(month(period) ORDER BY period DESC) AS m,
        list_stddev_pop(positive) / list_avg(positive) AS spread,
        100 * (v[1] / v[5] - 1) AS change
    FROM statement_series
    WHERE freq = 'quarterly'
    GROUP BY symbol, metric
)
SELECT
    symbol, metric, points,
    if(len(positive) >= 4 AND spread < 1000, spread, NULL) AS variation,
    if(m[1] = m[5] AND v[1] > 0 AND v[5] > 0 AND abs(change) < 10000, change, NULL) AS yoy
FROM histories
