-- What a JSON export of the facts holds.
SELECT
    symbol, fact_key,
    row_number() OVER (PARTITION BY symbol ORDER BY f.ord, fact_key) AS ord,
    num_value, if(num_value IS NULL, f.text_value, NULL) AS text_value
FROM distinct_facts f
WHERE num_value IS NOT NULL OR f.text_value NOT IN ('', 'None', 'N/A')
