-- The distinct rows, trimmed, with their parsed day and the rules that they break.
-- uses: dedup_sales_export, padding
WITH trimmed AS (
    SELECT source_order, copies, product_key, customer_key, quantity, net_price,
           trim(COLUMNS(* EXCLUDE (source_order, copies, product_key, customer_key,
                                   quantity, net_price)), (FROM padding))
    FROM dedup_sales_export
)
SELECT *,
       CASE WHEN order_date SIMILAR TO '\d\d?/\d\d?/\d{4}' AND order_date NOT LIKE '%/0000'
            THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS order_day,
       order_day IS NULL AS bad_date,
       (isfinite(quantity) AND quantity > 0) IS NOT TRUE AS bad_quantity,
       (isfinite(net_price) AND net_price > 0) IS NOT TRUE AS bad_price,
       CASE WHEN bad_date THEN 'bad_date'
            WHEN bad_quantity THEN 'bad_quantity'
            WHEN bad_price THEN 'bad_price' END AS reason
FROM trimmed
