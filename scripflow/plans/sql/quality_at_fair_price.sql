-- The top fifth by alpha, where the P/E is positive and at most the median.
SELECT
    symbol, alpha, f['pe'] AS pe,
    quantile_cont(alpha, 0.8) OVER () AS alpha_threshold,
    median(f['pe']) OVER () AS pe_threshold
FROM alpha_ranking JOIN clipped_figures USING (symbol)
QUALIFY alpha >= alpha_threshold - 1e-9 AND pe > 0 AND pe <= pe_threshold + 1e-9
