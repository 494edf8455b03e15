-- Returns before and after tax, volatility, Sharpe ratio and worst drawdown.
SELECT
    desk_id, side,
    arg_max(equity, trade_date) AS final_equity,
    final_equity - 0.15 * greatest(final_equity - 5e6, 0) AS after_tax,
    final_equity / 5e6 - 1 AS total_return,
    after_tax / 5e6 - 1 AS after_tax_return,
    pow(greatest(after_tax, 0) / 5e6, 365.25 / (max(trade_date) - min(trade_date))) - 1 AS cagr,
    stddev_samp(coalesce(daily_return, 0)) * sqrt(252) AS volatility,
    if(volatility = 0, 0, cagr / volatility) AS sharpe,
    min(drawdown) AS max_drawdown
FROM equity_returns
GROUP BY desk_id, side
HAVING count(*) >= 2
