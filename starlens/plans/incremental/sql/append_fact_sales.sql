-- uses: build_fact_sales
SELECT *, false AS is_new FROM mart_sales
UNION ALL
SELECT sales_key + (SELECT coalesce(max(sales_key), 0) FROM mart_sales), * EXCLUDE (sales_key), true
FROM build_fact_sales
