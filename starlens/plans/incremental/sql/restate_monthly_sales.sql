-- uses: judged_messages, merge_order_lines
WITH states AS (
    SELECT order_day, product_key, amount AS reported, 0 AS restated
    FROM judged_messages
    WHERE (is_cancelled OR amount IS NOT NULL) AND received_at < TIMESTAMPTZ '2012-09-01 00:00:00+00'
    QUALIFY is_cancelled IS NOT TRUE AND 1 = row_number() OVER (
        PARTITION BY order_line_id ORDER BY changed_at DESC NULLS LAST, message_id DESC
    )
    UNION ALL
    SELECT order_date, product_key, 0, sales_amount FROM merge_order_lines
)
SELECT strftime(order_day, '%Y-%m') AS year_month, brand,
       sum(reported) AS reported_sales, sum(restated) AS restated_sales,
       restated_sales - reported_sales AS difference
FROM states LEFT JOIN mart_product USING (product_key)
GROUP BY 1, 2
