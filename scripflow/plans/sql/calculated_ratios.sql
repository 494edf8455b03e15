-- The six ratios calculated from raw facts, rounded half-even on their decimal form.
WITH chosen AS (
    SELECT
        *,
        ' (Mar ' || year || ')' AS march,
        [if(pair[1] IS NULL OR pair[1].number = 0, pair[2], pair[1]) FOR pair IN [
            [figure['Debt'], figure['Borrowings']],
            [figure['Borrowings+' || march], figure['Debt' || march]],
            [figure['Sales+ (' || trailing_key || ')'], figure['Sales+' || march]],
            [figure['Net Profit+ (' || trailing_key || ')'], figure['Net Profit+' || march]]
        ]] AS pick,
        [figure[[k FOR k IN all_keys IF contains(k, 'Mar ' || year) AND contains(lower(k), p)][-1]]
         FOR p IN ['current assets', 'current liabilities']] AS short_term
    FROM company_figures
), inputs AS (
    SELECT
        *,
        if(pick[1] IS NULL OR figure['Equity Capital'] IS NULL OR figure['Reserves'] IS NULL,
           [pick[2], figure['Equity Capital' || march], figure['Reserves' || march]],
           [pick[1], figure['Equity Capital'], figure['Reserves']]) AS funding,
        [figure['Market Cap'], figure['Current Price'], figure['Book Value'], pick[3], pick[4]]
            AS raw,
        list_transform(raw, lambda x, i: coalesce(x.number, TRY_CAST(regexp_extract(
            replace(replace(x.text, ',', ''), if(i = 1, 'Cr.', ','), ''),
            '^[\s\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\p{Z}]*$', 1) AS DOUBLE))) AS n,
        if(list_count(n) = len([x FOR x IN raw IF x IS NOT NULL]), n, NULL) AS v
    FROM chosen
), quotients AS (
    SELECT
        *,
        [TRY_CAST(if(q[2] > 0, q[1] / q[2] * q[3], NULL)::VARCHAR AS DECIMAL(35, 19)) * 100
            FOR q IN [
            [funding[1].number, funding[2].number + funding[3].number, 1],
            [short_term[1].number, short_term[2].number, 1],
            [nullif(v[1], 0), v[5], 1],
            [nullif(v[1], 0), v[4], 1],
            [nullif(v[2], 0), v[3], 1],
            [nullif(v[5], 0), v[1], 100]
        ]] AS hundredths,
        [if(h - floor(h) = 0.5, floor(h) + abs(floor(h) % 2), round(h))::DOUBLE / 100
         FOR h IN hundredths] AS rounded
    FROM inputs
)
SELECT
    symbol,
    year::INTEGER AS latest_year,
    rounded[1] AS debt_to_equity,
    rounded[2] AS current_ratio,
    nullif(rounded[3], figure['Stock P/E'].number) AS calculated_pe,
    rounded[4] AS price_to_sales,
    nullif(rounded[5], figure['Price to book value'].number) AS calculated_pb,
    rounded[6] AS earnings_yield
FROM quotients
