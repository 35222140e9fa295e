-- uses: sales_lines
SELECT 4 - bit_count(grouping(quarter_number, month_number, day_number))::INT AS level_number,
       calendar_year, quarter_number, month_number, day_number, sum(sales_amount) AS sales
FROM (
    SELECT *, quarter(calendar_date)::INT AS quarter_number,
           month(calendar_date)::INT AS month_number, day(calendar_date)::INT AS day_number
    FROM sales_lines
    WHERE calendar_date IS NOT NULL
)
GROUP BY calendar_year, ROLLUP (quarter_number, month_number, day_number)
