WITH records(table_name, record) AS (
    SELECT 'mart_sales', to_json(t) FROM mart_sales AS t
    UNION ALL SELECT 'mart_forecast', to_json(t) FROM mart_forecast AS t
    UNION ALL SELECT 'mart_product', to_json(t) FROM mart_product AS t
    UNION ALL SELECT 'mart_customer', to_json(t) FROM mart_customer AS t
    UNION ALL SELECT 'mart_date', to_json(t) FROM mart_date AS t
    UNION ALL SELECT 'mart_brand', to_json(t) FROM mart_brand AS t
    UNION ALL SELECT 'mart_geography', to_json(t) FROM mart_geography AS t
)
SELECT table_name, column_name, ordinal_position::INT AS column_position,
       count(record) AS row_count,
       count(record) FILTER (coalesce(record ->> column_name, '') = '') AS empty_fields,
       CASE WHEN data_type = 'VARCHAR'
            THEN coalesce(sum(length(record ->> column_name)), 0)::BIGINT END AS text_length
FROM information_schema.columns LEFT JOIN records USING (table_name)
WHERE starts_with(table_name, 'mart_')
GROUP BY table_name, column_name, ordinal_position, data_type
