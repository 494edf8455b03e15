-- One row per investable company, with its clipped features by name.
SELECT symbol, map_from_entries(list((feature, value))) AS f
FROM winsorized_fundamentals
GROUP BY symbol
