-- The investable universe ranked by alpha. SQL cannot state the clusters that go with it.
WITH filled AS (
    SELECT
        symbol, composite,
        coalesce(f['pe'], median(f['pe']) OVER ()) AS pe,
        coalesce(f['growth_cagr'], median(f['growth_cagr']) OVER ()) AS cagr
    FROM quality_factors JOIN clipped_figures USING (symbol)
), scores AS (
    SELECT
        symbol,
        coalesce((composite - avg(composite) OVER ()) / nullif(stddev_samp(composite) OVER (), 0),
            0)
            AS quality_score,
        coalesce((avg(pe) OVER () - pe) / nullif(stddev_samp(pe) OVER (), 0), 0) AS value_score,
        coalesce((cagr - avg(cagr) OVER ()) / nullif(stddev_samp(cagr) OVER (), 0), 0)
            AS momentum_score,
        0.60 * quality_score + 0.25 * value_score + 0.15 * momentum_score AS alpha
    FROM filled
)
SELECT
    symbol, row_number() OVER (ORDER BY round(alpha, 9) DESC, symbol) AS position,
    alpha, quality_score, value_score, momentum_score, warnings
FROM scores JOIN warning_flags USING (symbol)
