-- Each screen field from its first candidate key that is present, readable or not.
WITH candidates AS (
    SELECT
        symbol, rule_name,
        translate(upper(text_value), '₹,%', '') AS bare,
        [s FOR s IN ['CR', 'L', 'K'] IF contains(bare, s)][1] AS suffix,
        regexp_extract(
            replace(bare, coalesce(suffix, ''), ''),
            '^[\s\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?)[\s\p{Z}]*$', 1) AS digits,
        coalesce(num_value, TRY_CAST(digits AS DOUBLE)
            * CASE suffix WHEN 'CR' THEN 1e7 WHEN 'L' THEN 1e5 WHEN 'K' THEN 1e3 ELSE 1 END)
                AS value
    FROM company_facts JOIN key_rules USING (fact_key)
    WHERE rule_set = 'screen'
    QUALIFY row_number() OVER (PARTITION BY symbol, rule_name ORDER BY rule_id) = 1
), companies AS (
    SELECT symbol, map_from_entries(list((rule_name, value)) FILTER (isfinite(value))) AS f
    FROM company_figures LEFT JOIN candidates USING (symbol)
    GROUP BY symbol
)
SELECT
    symbol, f['price'] AS price, f['pe'] AS pe, f['roce'] AS roce, f['roe'] AS roe, f['opm'] AS opm,
    f['debt_to_equity'] AS debt_to_equity, f['div_yield'] AS div_yield,
    f['sales_2024'] AS sales_2024, f['sales_2021'] AS sales_2021,
    f['profit_2024'] AS profit_2024, f['profit_2021'] AS profit_2021,
    f['interest_coverage'] AS interest_coverage
FROM companies
