-- Each file with its JSON objects; null unless its text is one standard array of objects.
-- DuckDB's parser also accepts trailing commas, NaN and Infinity, so these are ruled out apart.
WITH parsed AS (
    SELECT *, CASE
        WHEN json_valid(file_text) AND NOT regexp_matches(
            regexp_replace(file_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN try_cast(file_text AS JSON) END AS document
    FROM export_files
)
SELECT file_id, delivery_id, dataset, file_text IS NULL AS is_missing,
       CASE WHEN json_type(document) = 'ARRAY'
             AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]') END AS records
FROM parsed
