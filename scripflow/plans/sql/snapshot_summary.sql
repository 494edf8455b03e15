-- The size of the snapshot and of the ratio catalog.
SELECT
    count(DISTINCT symbol) AS companies,
    count(*) AS facts,
    facts / nullif(companies, 0) AS facts_per_company,
    (SELECT count(DISTINCT fact_key) FROM key_rules WHERE rule_set = 'catalog') AS catalog_names
FROM distinct_facts
