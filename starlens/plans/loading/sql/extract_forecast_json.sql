-- uses: file_records, check_export_files
SELECT file_id, record_number::INT AS record_number,
       record ->> 'CountryRegion' AS country_region,
       record ->> 'Brand' AS brand,
       try_cast(record ->> 'Forecast' AS DOUBLE) AS forecast,
       try_cast(record ->> 'Year' AS INT) AS forecast_year
FROM (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_number
    FROM file_records JOIN check_export_files USING (file_id)
    WHERE dataset = 'forecast' AND delivery_ok
)
