-- uses: delivered_records, check_export_files
SELECT * EXCLUDE (delivery_id)
FROM delivered_records
WHERE file_id IN (SELECT file_id FROM check_export_files WHERE delivery_ok)
