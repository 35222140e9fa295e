-- uses: judged_sales, clean_forecast
WITH sales AS (
    SELECT (SELECT count(*) FROM sales_export) AS read,
           (SELECT count(*) FROM sales_export) - count(*) AS duplicate,
           count(*) FILTER (reason = 'bad_date') AS bad_date,
           count(*) FILTER (reason = 'bad_quantity') AS bad_quantity,
           count(*) FILTER (reason = 'bad_price') AS bad_price,
           count(*) FILTER (reason IS NULL) AS kept,
           count(*) FILTER (reason IS NULL AND customer_name IS NULL) AS filled_customer_name,
           count(*) FILTER (reason IS NULL AND education IS NULL) AS filled_education,
           count(*) FILTER (reason IS NULL AND occupation IS NULL) AS filled_occupation
    FROM judged_sales
), forecast AS (
    SELECT (SELECT count(*) FROM forecast_export) AS read,
           (SELECT count(*) FROM forecast_export) - count(*) AS duplicate,
           count(*) AS kept,
           count(*) FILTER (needs_review) AS flagged
    FROM clean_forecast
)
SELECT 'sales' AS dataset, * FROM (UNPIVOT sales ON COLUMNS(*) INTO NAME metric VALUE row_count)
UNION ALL
SELECT 'forecast', * FROM (UNPIVOT forecast ON COLUMNS(*) INTO NAME metric VALUE row_count)
