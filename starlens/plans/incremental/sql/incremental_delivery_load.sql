-- uses: check_export_files, judged_records
WITH deliveries AS (
    SELECT DISTINCT delivery_id, delivery_ok FROM check_export_files
), records AS (
    SELECT delivery_id, amount, 1 = row_number() OVER (
        PARTITION BY product_key, product_name, brand, color, subcategory, category, customer_key,
                     customer_code, customer_name, education, occupation, continent, city,
                     state_name, country_region, order_date, quantity, net_price
        ORDER BY delivery_id
    ) AS is_first
    FROM judged_records JOIN deliveries USING (delivery_id)
    WHERE delivery_ok
)
SELECT delivery_id, if(delivery_ok, 'loaded', 'rejected') AS status,
       count(is_first) AS record_count,
       count(*) FILTER (is_first AND amount IS NOT NULL) AS new_lines,
       count(*) FILTER (is_first AND amount IS NULL) AS bad_lines,
       count(*) FILTER (NOT is_first) AS duplicates,
       coalesce(sum(amount) FILTER (is_first), 0) AS sales
FROM deliveries LEFT JOIN records USING (delivery_id)
GROUP BY ALL
