-- uses: sales_lines
WITH purchases AS (
    SELECT customer_key, calendar_date, sales_amount,
           date_trunc('quarter', min(calendar_date) OVER (PARTITION BY customer_key))::DATE
               AS cohort_start
    FROM sales_lines
    WHERE sales_amount > 0 AND has_customer AND calendar_date IS NOT NULL
), cohorts AS (
    SELECT cohort_start, count(DISTINCT customer_key) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_start, date_diff('quarter', cohort_start, calendar_date)::INT AS quarters_since,
       cohort_size, count(DISTINCT customer_key) AS active_customers,
       active_customers / cohort_size AS retention, sum(sales_amount) AS sales
FROM purchases JOIN cohorts USING (cohort_start)
GROUP BY 1, 2, 3
