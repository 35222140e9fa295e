-- uses: judged_messages
SELECT order_line_id, message_id, order_day AS order_date, product_key, customer_key,
       units AS quantity, price AS net_price, amount AS sales_amount
FROM judged_messages
WHERE is_cancelled OR amount IS NOT NULL
QUALIFY is_cancelled IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY order_line_id ORDER BY changed_at DESC NULLS LAST, message_id DESC
)
