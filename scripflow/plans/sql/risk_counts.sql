-- Investable stocks with high leverage or thin interest coverage.
SELECT
    count(*) AS stocks,
    count(*) FILTER (f['borrowings'] / nullif(f['equity'], 0) > 2) AS high_leverage,
    count(*) FILTER (f['interest_coverage'] < 2) AS low_coverage
FROM clipped_figures
