-- Each fact once, with NULL for a number that is not finite.
SELECT DISTINCT
    symbol, fact_key, ord, if(isfinite(num_value), num_value, NULL) AS num_value, text_value
FROM company_facts
