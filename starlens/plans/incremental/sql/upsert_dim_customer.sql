-- uses: clean_sales
WITH incoming AS (
    FROM clean_sales
    WHERE customer_key IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_key ORDER BY order_date DESC, source_order DESC
    )
), merged AS (
    SELECT customer_key, n.customer_code,
           coalesce(nullif(n.customer_name, 'Unknown'), o.customer_name, 'Unknown')
               AS customer_name,
           coalesce(nullif(n.education, 'Unknown'), o.education, 'Unknown') AS education,
           coalesce(nullif(n.occupation, 'Unknown'), o.occupation, 'Unknown') AS occupation,
           n.continent, n.city, n.state_name, n.country_region
    FROM incoming AS n LEFT JOIN mart_customer AS o USING (customer_key)
), changed AS (
    FROM merged EXCEPT FROM mart_customer
)
SELECT *, if(customer_key IN (SELECT customer_key FROM mart_customer), 'updated', 'inserted')
           AS merge_action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM mart_customer ANTI JOIN changed USING (customer_key)
