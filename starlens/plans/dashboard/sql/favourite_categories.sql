-- The category on which each known customer spent most.
-- uses: sales_lines
SELECT customer_key, category AS top_category
FROM sales_lines
WHERE has_customer
GROUP BY customer_key, category
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_key ORDER BY sum(sales_amount) DESC, category NULLS LAST
)
