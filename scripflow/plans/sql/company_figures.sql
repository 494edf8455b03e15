-- Each company's present figures by key, with its latest year and its trailing-year column.
SELECT
    symbol,
    max(list_max(regexp_extract_all(fact_key, '\(Mar (\d{4})\)', 1))) AS year,
    first(fact_key ORDER BY ord, fact_key)
        FILTER (contains(fact_key, 'TTM:') AND contains(fact_key, 'Column_')) AS trailing_key,
    map_from_entries(list((fact_key, {'number': num_value, 'text': text_value}))
        FILTER (num_value IS NOT NULL OR text_value <> '')) AS figure,
    list(fact_key ORDER BY ord, fact_key) AS all_keys
FROM distinct_facts
GROUP BY symbol
