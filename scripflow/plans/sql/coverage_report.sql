-- How many of each category's wanted names occur in a company's keys.
SELECT
    symbol,
    rule_name AS category,
    count(DISTINCT f.fact_key) AS data_points,
    (count(DISTINCT r.fact_key) FILTER (contains(lower(f.fact_key), lower(r.fact_key))))::INT
        AS found,
    count(DISTINCT r.fact_key)::INT AS wanted,
    found || '/' || wanted AS coverage
FROM company_facts f
JOIN key_rules r ON r.rule_set = 'coverage'
GROUP BY symbol, rule_name
