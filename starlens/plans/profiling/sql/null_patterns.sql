-- uses: dedup_sales_export
SELECT customer_name IS NULL AS name_missing,
       education IS NULL AS education_missing,
       occupation IS NULL AS occupation_missing,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS row_share,
       count(DISTINCT customer_key) AS customers
FROM dedup_sales_export
GROUP BY 1, 2, 3
