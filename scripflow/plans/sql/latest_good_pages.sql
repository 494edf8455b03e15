-- Each watched symbol's latest usable fetch.
WITH good AS (
    SELECT DISTINCT ON (symbol) symbol, fetch_id, url, fetched_at, strlen(html) AS html_bytes
    FROM company_pages
    WHERE status = 200 AND html IS NOT NULL
    ORDER BY fetched_at DESC, fetch_id DESC
), tried AS (
    SELECT symbol, count(*) AS fetches, last(status ORDER BY fetched_at, fetch_id) AS last_status
    FROM company_pages
    GROUP BY symbol
)
SELECT DISTINCT
    symbol,
    CASE WHEN fetch_id IS NOT NULL THEN 'ok' WHEN fetches IS NULL THEN 'never_fetched'
         WHEN last_status = 404 THEN 'not_found' ELSE 'failed' END AS outcome,
    coalesce(fetches, 0) AS attempts, fetch_id, url, fetched_at, html_bytes
FROM watchlist LEFT JOIN good USING (symbol) LEFT JOIN tried USING (symbol)
