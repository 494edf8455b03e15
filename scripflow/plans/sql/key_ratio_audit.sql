-- The first key that equals each key ratio's name, else the first that contains it.
WITH checks AS (
    SELECT DISTINCT symbol, r.fact_key AS wanted
    FROM company_figures JOIN key_rules r ON r.rule_set = 'audit'
)
SELECT
    c.symbol, wanted,
    CASE WHEN fact_key IS NULL THEN 'not_found' WHEN lower(fact_key) = lower(wanted) THEN 'exact'
         ELSE 'partial' END AS match_kind,
    fact_key AS matched_key, num_value, text_value
FROM checks c
LEFT JOIN distinct_facts f ON f.symbol = c.symbol AND contains(lower(fact_key), lower(wanted))
QUALIFY row_number() OVER (PARTITION BY c.symbol, wanted ORDER BY match_kind, ord, fact_key) = 1
