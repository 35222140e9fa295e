-- The clean lines with their amounts.
-- uses: clean_sales
SELECT *, (round_even(quantity * net_price * 100, 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS sales_amount
FROM clean_sales
