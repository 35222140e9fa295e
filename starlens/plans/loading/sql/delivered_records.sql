-- The typed records of every valid sales file, whatever its delivery.
-- uses: file_records
SELECT file_id, delivery_id, record_number::INT AS record_number,
       try_cast(record ->> 'ProductKey' AS BIGINT) AS product_key,
       record ->> 'Product Name' AS product_name,
       record ->> 'Brand' AS brand,
       record ->> 'Color' AS color,
       record ->> 'Subcategory' AS subcategory,
       record ->> 'Category' AS category,
       try_cast(record ->> 'CustomerKey' AS BIGINT) AS customer_key,
       record ->> 'Customer Code' AS customer_code,
       record ->> 'Name' AS customer_name,
       record ->> 'Education' AS education,
       record ->> 'Occupation' AS occupation,
       record ->> 'Continent' AS continent,
       record ->> 'City' AS city,
       record ->> 'State' AS state_name,
       record ->> 'CountryRegion' AS country_region,
       record ->> 'OrderDate' AS order_date,
       try_cast(record ->> 'Quantity' AS DOUBLE) AS quantity,
       try_cast(record ->> 'Net Price' AS DOUBLE) AS net_price
FROM (
    SELECT file_id, delivery_id, unnest(records) AS record,
           generate_subscripts(records, 1) AS record_number
    FROM file_records
    WHERE dataset = 'sales'
)
