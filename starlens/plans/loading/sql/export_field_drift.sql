-- uses: file_records
WITH records AS (
    SELECT dataset, delivery_id, unnest(records) AS record FROM file_records
), used AS (
    SELECT dataset, field_name, count(*) AS records,
           min(delivery_id) AS first_delivery, max(delivery_id) AS last_delivery
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM records)
    GROUP BY ALL
), declared AS (
    SELECT 'sales' AS dataset, true AS is_declared, unnest([
        'ProductKey', 'Product Name', 'Brand', 'Color', 'Subcategory', 'Category', 'CustomerKey',
        'Customer Code', 'Name', 'Education', 'Occupation', 'Continent', 'City', 'State',
        'CountryRegion', 'OrderDate', 'Quantity', 'Net Price']) AS field_name
    UNION ALL
    SELECT 'forecast', true, unnest(['CountryRegion', 'Brand', 'Forecast', 'Year'])
), totals AS (
    SELECT dataset, count(*) AS all_records FROM records GROUP BY ALL
)
SELECT dataset, field_name, coalesce(used.records, 0) AS records, first_delivery, last_delivery,
       coalesce(used.records / all_records, 0) AS record_share,
       CASE WHEN is_declared IS NULL THEN 'undeclared'
            WHEN used.records IS NULL THEN 'always_absent'
            WHEN used.records < all_records THEN 'sometimes_absent'
            ELSE 'always_present' END AS status
FROM used
FULL JOIN declared USING (dataset, field_name)
LEFT JOIN totals USING (dataset)
