-- uses: padding
WITH cells AS (
    SELECT 'sales_export' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (source_order))::VARCHAR FROM sales_export)
    UNPIVOT INCLUDE NULLS (spelled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'forecast_export', *
    FROM (SELECT COLUMNS(* EXCLUDE (source_order))::VARCHAR FROM forecast_export)
    UNPIVOT INCLUDE NULLS (spelled FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT table_name, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float'
                ELSE 'integer' END AS kind
    FROM information_schema.columns
    WHERE table_name IN ('sales_export', 'forecast_export') AND column_name != 'source_order'
), typed AS (
    SELECT described.*, cells.column_name AS present,
           if(kind = 'float' AND isnan(try_cast(spelled AS DOUBLE)), NULL, spelled) AS filled,
           if(kind = 'text', filled, NULL) AS text,
           if(kind = 'text', NULL, try_cast(filled AS DOUBLE)) AS number
    FROM described LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, kind AS data_type,
       count(present) AS row_count,
       count(present) - count(filled) AS null_count,
       if(kind = 'float', count(DISTINCT number), count(DISTINCT filled)) AS distinct_count,
       min(text) AS min_text,
       max(text) AS max_text,
       if(kind = 'text', count(*) FILTER (text != trim(text, (FROM padding))), NULL)
           AS padded_count,
       min(number) AS min_number,
       max(number) AS max_number,
       if(kind = 'text', NULL, count(*) FILTER (number <= 0)) AS nonpositive_count
FROM typed
GROUP BY table_name, column_name, kind
