-- uses: planned_cells, sales_lines
SELECT country_region, brand,
       dense_rank() OVER (PARTITION BY country_region ORDER BY forecast DESC)::INT AS forecast_rank,
       forecast,
       sum(sales_amount) FILTER (calendar_year = 2009) AS sales,
       coalesce(sales, 0) - forecast AS difference,
       CASE WHEN difference > 0 THEN 'over' WHEN difference < 0 THEN 'under' ELSE 'equal' END
           AS outcome
FROM planned_cells LEFT JOIN sales_lines USING (country_region, brand)
GROUP BY country_region, brand, forecast
QUALIFY forecast_rank <= 3
