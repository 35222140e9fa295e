-- The sales rows that measures count.
-- uses: sales_rows
SELECT * FROM sales_rows WHERE sales_amount IS NOT NULL
