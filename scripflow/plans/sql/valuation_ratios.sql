-- P/E, price to sales, price to book and earnings yield.
SELECT symbol, calculated_pe, price_to_sales, calculated_pb, earnings_yield
FROM calculated_ratios
