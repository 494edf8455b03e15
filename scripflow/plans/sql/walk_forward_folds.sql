-- Runs of 126 test dates, each with its five-year training window.
WITH numbered AS (
    SELECT trade_date, ((row_number() OVER (ORDER BY trade_date) - 1) // 126)::INT AS fold
    FROM trading_dates
    WHERE trade_date >= DATE '2022-01-01'
), folds AS (
    SELECT
        fold, min(trade_date) AS test_start, max(trade_date) AS test_end,
        (test_start - 1 - INTERVAL 5 YEAR)::DATE AS train_start, test_start - 1 AS train_end
    FROM numbered
    GROUP BY fold
)
SELECT
    folds.*,
    count(*) FILTER (trade_date <= train_end) AS train_rows,
    count(DISTINCT ticker) FILTER (trade_date <= train_end) AS train_tickers,
    avg(target) FILTER (trade_date <= train_end) AS mean_target,
    count(*) FILTER (trade_date >= test_start) AS test_rows
FROM folds
LEFT JOIN technical_features ON trainable AND trade_date BETWEEN train_start AND test_end
GROUP BY ALL
