-- Figures too extreme to believe.
SELECT
    symbol,
    coalesce(nullif(concat_ws('; ',
        if(f['growth_cagr'] > 500, 'ExtremeGrowth', NULL),
        if(f['roe'] > 100, 'ExtremeROE', NULL),
        if(f['sales'] <= 1e7, 'LowSales', NULL),
        if(f['pe'] < 0, 'NegativePE', NULL)), ''), 'OK') AS warnings
FROM clipped_figures
