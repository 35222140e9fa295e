-- uses: both_facts
SELECT 3 - bit_count(grouping(country_region, brand))::INT AS level_number,
       calendar_year, country_region, brand,
       sum(sales_amount) AS sales,
       sum(planned) AS forecast,
       coalesce(sales, 0) - coalesce(forecast, 0) AS difference,
       coalesce(difference / nullif(forecast, 0), 0) AS variance_ratio,
       1 - abs(variance_ratio) AS accuracy
FROM both_facts
GROUP BY calendar_year, ROLLUP (country_region, brand)
