-- Each numeric fact's average rank among the same fact of all companies.
SELECT
    symbol, fact_key, num_value AS value,
    if(num_value IS NULL, NULL,
       (rank() OVER (PARTITION BY fact_key ORDER BY num_value NULLS LAST)
        + (count(*) OVER (PARTITION BY fact_key, num_value) - 1) / 2)
       / count(num_value) OVER (PARTITION BY fact_key)) AS pct_rank
FROM distinct_facts
