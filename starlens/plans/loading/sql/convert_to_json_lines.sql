-- uses: file_records
WITH required(dataset, names, first_key, last_key) AS (
    VALUES ('forecast', ['Brand', 'CountryRegion', 'Forecast', 'Year'], 'Year', 'Year'),
           ('sales',
            ['Brand', 'Category', 'City', 'Continent', 'CountryRegion', 'Customer Code',
             'CustomerKey', 'Education', 'Name', 'Net Price', 'Occupation', 'OrderDate',
             'Product Name', 'ProductKey', 'Quantity', 'State', 'Subcategory'],
            'ProductKey', 'CustomerKey')
), carried AS (
    SELECT *, flatten([json_keys(record) FOR record IN records]) AS present,
           [try_cast(record ->> last_key AS BIGINT) FOR record IN records
            IF try_cast(record ->> first_key AS BIGINT) IS NOT NULL] AS keys
    FROM file_records JOIN required USING (dataset)
), judged AS (
    SELECT *,
           CASE WHEN len(records) > 0 THEN nullif(array_to_string(
               [name FOR name IN names IF NOT list_contains(present, name)], ','), '')
           END AS missing_fields,
           CASE WHEN is_missing THEN 'missing' WHEN records IS NULL THEN 'invalid'
                WHEN missing_fields IS NULL THEN 'ok' ELSE 'incomplete' END AS status
    FROM carried
)
SELECT file_id, delivery_id, dataset, status, missing_fields,
       bool_and(status = 'ok') OVER (PARTITION BY delivery_id) AS accepted,
       if(accepted, len(records), 0) AS line_count,
       if(accepted, list_count(keys), 0) AS keyed_lines,
       if(accepted, list_max(keys), NULL) AS max_key
FROM judged
