-- Every fact as a number, in plain units and as a statement line in crore.
WITH stripped AS (
    SELECT DISTINCT
        symbol, fact_key, num_value,
        regexp_replace(text_value, '^[\s\p{Z}]+|[\s\p{Z}]+$|[₹,% ]', '', 'g') AS bare
    FROM company_facts
), sides AS (
    SELECT
        *,
        CASE WHEN regexp_matches(replace(bare, 'Cr.', ''), 'Lac|Lakh') THEN 1e5
             WHEN contains(bare, 'Cr.') THEN 1e7 END AS unit,
        string_split(replace(replace(replace(bare, 'Cr.', ''), 'Lac', ''), 'Lakh', ''), '/')
            AS side,
        if(contains(side[1], '(') AND contains(side[1], ')'),
           '-' || translate(side[1], '()', ''), side[1]) AS signed,
        [if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), TRY_CAST(t AS DOUBLE),
            NULL)
         FOR t IN [side[1], side[2], signed]] AS number
    FROM stripped
), scaled AS (
    SELECT
        *,
        CASE WHEN len(side) > 2 THEN NULL
             WHEN number[1] IS NOT NULL AND number[2] IS NOT NULL THEN number[1] / number[2]
             ELSE number[3] END AS figure,
        [coalesce(num_value * m, figure * coalesce(unit, m)) FOR m IN [1, 1e7]] AS amounts
    FROM sides
)
SELECT
    symbol, fact_key,
    if(isfinite(amounts[1]), amounts[1], NULL) AS amount,
    if(isfinite(amounts[2]), amounts[2], NULL) AS amount_if_crore
FROM scaled
