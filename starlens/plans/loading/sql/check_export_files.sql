-- uses: file_records
SELECT file_id, delivery_id,
       CASE WHEN is_missing THEN 'missing' WHEN records IS NULL THEN 'invalid' ELSE 'ok' END
           AS status,
       len(records) AS record_count,
       list_unique(flatten(list_transform(records, lambda record: json_keys(record))))::INT
           AS field_count,
       bool_and(records IS NOT NULL) OVER (PARTITION BY delivery_id) AS delivery_ok
FROM file_records
