-- uses: dedup_sales_export, judged_sales, clean_sales, clean_forecast, padding
WITH texts AS (
    SELECT [product_name, brand, color, subcategory, category, customer_code, customer_name,
            education, occupation, continent, city, state_name, country_region, order_date] AS raw,
           (FROM padding) AS characters
    FROM dedup_sales_export
), findings(finding, examined, affected) AS (
    SELECT 'duplicate_rows', count(*), count(*) - (SELECT count(*) FROM dedup_sales_export)
    FROM sales_export
    UNION ALL
    SELECT 'padded_text', count(*),
           count(*) FILTER (len(list_filter(raw, lambda text: text != trim(text, characters))) > 0)
    FROM texts
    UNION ALL
    SELECT 'color_is_subcategory', count(*), count(*) FILTER (color = subcategory) FROM judged_sales
    UNION ALL
    SELECT 'no_demographics', count(*),
           count(*) FILTER (customer_name IS NULL AND education IS NULL AND occupation IS NULL)
    FROM judged_sales
    UNION ALL
    SELECT 'missing_key', count(*), count(*) FILTER (product_key IS NULL OR customer_key IS NULL)
    FROM judged_sales
    UNION ALL SELECT 'bad_date', count(*), count(*) FILTER (bad_date) FROM judged_sales
    UNION ALL SELECT 'bad_quantity', count(*), count(*) FILTER (bad_quantity) FROM judged_sales
    UNION ALL SELECT 'bad_price', count(*), count(*) FILTER (bad_price) FROM judged_sales
    UNION ALL
    SELECT 'no_forecast', count(*), count(*) FILTER (NOT EXISTS (
        FROM clean_forecast AS f
        WHERE f.country_region = s.country_region AND f.brand = s.brand
          AND f.forecast_year = year(s.order_date)))
    FROM clean_sales AS s
)
SELECT *, affected / nullif(examined, 0) AS affected_share FROM findings
