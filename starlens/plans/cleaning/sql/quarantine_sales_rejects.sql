-- uses: dedup_sales_export, judged_sales
SELECT source_order, reason, raw.copies, raw.product_key, raw.customer_key,
       raw.order_date, raw.quantity, raw.net_price
FROM dedup_sales_export AS raw JOIN judged_sales USING (source_order)
WHERE reason IS NOT NULL
