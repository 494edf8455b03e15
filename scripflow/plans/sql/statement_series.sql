-- Period-stamped facts as annual and quarterly series.
WITH lines(label, metric, in_crore, annual, quarterly) AS (
    VALUES
        ('Sales+', 'sales', true, true, true),
        ('Operating Profit', 'op_profit', true, true, false),
        ('Net Profit+', 'net_profit', true, true, true),
        ('ROE %', 'roe', false, true, false),
        ('ROCE %', 'roce', false, true, false),
        ('OPM %', 'op_margin', false, false, true)
), stamped AS (
    SELECT
        *,
        regexp_extract(fact_key, '^(.*) \((Mar|Jun|Sep|Dec) (\d{4})\)$', ['label', 'mon', 'yyyy'])
            AS k
    FROM normalize_amounts
)
SELECT
    symbol, metric,
    CASE WHEN annual AND k.mon = 'Mar' THEN 'annual' WHEN quarterly THEN 'quarterly' END AS freq,
    make_date(TRY_CAST(k.yyyy AS INT), 3 * list_position(['Mar', 'Jun', 'Sep', 'Dec'], k.mon), 1)
        AS period,
    if(in_crore, amount_if_crore, amount) AS value
FROM stamped JOIN lines ON lines.label = k.label
WHERE freq IS NOT NULL AND value IS NOT NULL AND k.yyyy <> '0000'
