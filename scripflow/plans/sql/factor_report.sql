-- Each quality factor's mean, spread and share of stocks above its median.
WITH scores AS (
    SELECT factor, score, median(score) OVER (PARTITION BY factor) AS median_score
    FROM quality_factors UNPIVOT (score FOR factor IN (COLUMNS(* EXCLUDE (symbol))))
)
SELECT
    factor, count(*) AS stocks, avg(score) AS mean_score, stddev_samp(score) AS std_score,
    median_score, 100 * avg((score > median_score + 1e-12)::INT) AS percent_above_median
FROM scores
GROUP BY factor, median_score
