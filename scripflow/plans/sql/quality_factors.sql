-- Weighted z-scores, with each factor's weights rescaled over the features that exist.
WITH weights(factor, feature, weight) AS (
    VALUES
        ('profitability', 'roce', 0.4), ('profitability', 'roe', 0.3),
        ('profitability', 'op_margin', 0.2), ('profitability', 'net_margin', 0.1),
        ('safety', 'interest_coverage', 0.6), ('safety', 'debt_to_assets', -0.4),
        ('growth', 'growth_cagr', 0.6), ('growth', 'sales_yoy', 0.4),
        ('earnings', 'op_margin_variation', -0.7), ('earnings', 'asset_turnover', 0.3)
), z_scores AS (
    SELECT
        symbol, feature,
        coalesce((value - avg(value) OVER peers) / nullif(stddev_samp(value) OVER peers, 0), 0) AS z
    FROM winsorized_fundamentals
    WINDOW peers AS (PARTITION BY feature)
), scores AS (
    SELECT symbol, factor, sum(weight * z) / sum(abs(weight)) AS score
    FROM z_scores LEFT JOIN weights USING (feature)
    GROUP BY symbol, factor
)
SELECT
    symbol,
    coalesce(max(score) FILTER (factor = 'profitability'), 0) AS profitability,
    coalesce(max(score) FILTER (factor = 'safety'), 0) AS safety,
    coalesce(max(score) FILTER (factor = 'growth'), 0) AS growth,
    coalesce(max(score) FILTER (factor = 'earnings'), 0) AS earnings,
    (profitability + safety + growth + earnings) / 4 AS composite
FROM scores
GROUP BY symbol
