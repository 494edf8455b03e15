-- The features and derived ratios of the investable companies.
SELECT *
FROM (
    SELECT * FROM company_fundamentals
    UNION ALL
    SELECT *
    FROM derived_ratios UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (symbol))))
) SEMI JOIN investable_universe USING (symbol)
