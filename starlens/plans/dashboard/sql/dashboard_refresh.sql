-- uses: kpi_summary, sales_trend, country_comparison, top_products, top_customers
-- uses: category_breakdown, brand_mix, slicer_options
SELECT 'kpi_summary' AS visual, count(*) AS row_count, sum(total_sales) AS control_total
FROM kpi_summary
UNION ALL SELECT 'sales_trend', count(*), sum(sales) FROM sales_trend
UNION ALL SELECT 'country_comparison', count(*), sum(sales_2009) FROM country_comparison
UNION ALL SELECT 'top_products', count(*), sum(sales) FROM top_products
UNION ALL SELECT 'top_customers', count(*), sum(sales) FROM top_customers
UNION ALL SELECT 'category_breakdown', count(*), sum(sales) FROM category_breakdown
UNION ALL SELECT 'brand_mix', count(*), sum(sales) FROM brand_mix
UNION ALL SELECT 'slicer_options', count(*), NULL FROM slicer_options
