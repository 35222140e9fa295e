-- uses: sales_lines
WITH days AS (
    SELECT DISTINCT calendar_date, (calendar_date - INTERVAL 1 YEAR)::DATE AS prior_date
    FROM mart_date
)
SELECT country_region, d.calendar_date, prior_date,
       sum(sales_amount) FILTER (sold_on = d.calendar_date) AS sales,
       sum(sales_amount) FILTER (sold_on = prior_date) AS prior_sales,
       coalesce(sales, 0) - coalesce(prior_sales, 0) AS difference
FROM (SELECT *, unnest([calendar_date, prior_date]) AS sold_on FROM days) AS d
JOIN sales_lines AS l ON l.calendar_date = sold_on
GROUP BY 1, 2, 3
