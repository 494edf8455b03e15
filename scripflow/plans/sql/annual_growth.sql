-- Compound growth over 1, 3 and 5 observations, and the linear trend, of each annual series.
WITH histories AS (
    SELECT
        symbol, metric, count(*)::INT AS points, regr_slope(value, year(period)) AS fitted,
        if(abs(fitted) < 1e-13 * max(abs(value)), 0, fitted) AS trend,
        list(value ORDER BY period DESC) AS v, list(year(period) ORDER BY period DESC) AS y
    FROM statement_series
    WHERE freq = 'annual'
    GROUP BY symbol, metric
), growth AS (
    SELECT
        *,
        [if(v[1] >= 1e-10 AND v[1 + k] >= 1e-10, pow(v[1] / v[1 + k], 1 / (y[1] - y[1 + k])) - 1,
            NULL)
         FOR k IN [1, 3, 5]] AS rates,
        [if(rate <= 1000, 100 * rate, NULL) FOR rate IN rates] AS cagr
    FROM histories
)
SELECT
    symbol, metric, points, cagr[1] AS cagr_1, cagr[2] AS cagr_3, cagr[3] AS cagr_5,
    if(points >= 3 AND abs(trend) < 1e10, trend, NULL) AS slope
FROM growth
