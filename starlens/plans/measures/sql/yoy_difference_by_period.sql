-- uses: sales_lines
WITH days AS (
    SELECT DISTINCT calendar_date, period_type,
           date_trunc(period_type, calendar_date)::DATE AS period_start
    FROM (SELECT calendar_date, unnest(['year', 'quarter', 'month']) AS period_type FROM mart_date)
), periods AS (
    SELECT DISTINCT period_type, period_start FROM days
)
SELECT country_region, brand, p.period_type, p.period_start,
       sum(sales_amount) FILTER (d.period_start = p.period_start) AS sales,
       sum(sales_amount) FILTER (d.period_start < p.period_start) AS prior_sales,
       coalesce(sales, 0) - coalesce(prior_sales, 0) AS difference
FROM sales_lines
JOIN days AS d USING (calendar_date)
JOIN periods AS p
  ON p.period_type = d.period_type
 AND d.period_start IN (p.period_start, p.period_start - INTERVAL 1 YEAR)
GROUP BY 1, 2, 3, 4
