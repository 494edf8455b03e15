-- Every company's value of each feature that at least half of the companies have.
WITH measured AS (
    SELECT symbol, metric AS feature, value FROM resolve_metrics
    UNION ALL
    SELECT
        symbol, metric || unnest(['_cagr_1', '_cagr_3', '_cagr_5', '_slope']),
        unnest([cagr_1, cagr_3, cagr_5, slope])
    FROM annual_growth
    UNION ALL
    SELECT symbol, metric || unnest(['_variation', '_yoy']), unnest([variation, yoy])
    FROM quarterly_stability
), kept AS (
    SELECT feature
    FROM measured
    GROUP BY feature
    HAVING 2 * count(value) >= (SELECT count(*) FROM company_figures)
), wanted AS (
    SELECT symbol, unnest((SELECT list(feature) FROM kept)) AS feature FROM company_figures
)
SELECT * FROM wanted LEFT JOIN measured USING (symbol, feature)
