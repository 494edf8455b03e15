-- Open-to-open returns, and the next date's return clipped to ten percent.
WITH changes AS (
    SELECT
        ticker, trade_date,
        filled_open / nullif(lag(filled_open) OVER w, 0) - 1 AS open_return,
        lead(filled_open) OVER w / nullif(filled_open, 0) - 1 AS next_return
    FROM price_panel
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, trade_date, open_return, sign(next_return) * least(abs(next_return), 0.1) AS target
FROM changes
