-- Each metric from its first readable candidate key: exact spellings first, then any case.
WITH spellings AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY symbol, lower(fact_key) ORDER BY ord DESC,
            fact_key DESC) = 1
            AS is_last
    FROM normalize_amounts JOIN distinct_facts USING (symbol, fact_key)
), found AS (
    SELECT
        symbol, rule_name AS metric, if(multiplier = 1, amount, amount_if_crore) AS value,
        s.fact_key AS source_key
    FROM spellings s
    JOIN key_rules r ON r.rule_set = 'metric' AND lower(r.fact_key) = lower(s.fact_key)
    WHERE value IS NOT NULL AND (is_last OR r.fact_key = s.fact_key)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, rule_name ORDER BY r.fact_key <> s.fact_key, rule_id) = 1
), wanted AS (
    SELECT DISTINCT symbol, rule_name AS metric
    FROM company_figures JOIN key_rules ON rule_set = 'metric'
)
SELECT * FROM wanted LEFT JOIN found USING (symbol, metric)
