-- uses: planned_cells, sales_lines
WITH cell_days AS (
    SELECT *, unnest((
        SELECT list(DISTINCT calendar_date) FROM mart_date WHERE year(calendar_date) = 2009
    )) AS calendar_date
    FROM planned_cells
)
SELECT country_region, brand, calendar_date,
       coalesce(sum(sales_amount), 0) AS day_sales,
       sum(day_sales) OVER (PARTITION BY country_region, brand ORDER BY calendar_date) AS ytd_sales,
       forecast,
       coalesce(ytd_sales / nullif(forecast, 0), 0) AS attainment
FROM cell_days LEFT JOIN sales_lines USING (country_region, brand, calendar_date)
GROUP BY country_region, brand, calendar_date, forecast
