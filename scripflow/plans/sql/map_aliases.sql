-- The facts, with the last match of each standard name's aliases copied to that name.
WITH copies AS (
    SELECT f.symbol, r.rule_name AS fact_key, f.num_value, f.text_value, f.fact_key AS source_key
    FROM distinct_facts f
    JOIN key_rules r ON r.rule_set = 'alias' AND contains(lower(f.fact_key), lower(r.fact_key))
    QUALIFY row_number() OVER (
        PARTITION BY f.symbol, r.rule_name ORDER BY f.ord DESC, f.fact_key DESC) = 1
)
SELECT * FROM copies
UNION ALL
SELECT symbol, fact_key, num_value, text_value, NULL
FROM distinct_facts ANTI JOIN copies USING (symbol, fact_key)
