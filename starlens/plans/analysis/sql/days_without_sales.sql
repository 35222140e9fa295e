-- uses: sales_rows
WITH idle AS (
    SELECT *, unnest((SELECT list(calendar_date) FROM mart_date)) AS calendar_date
    FROM (SELECT DISTINCT country_region, state_name FROM mart_customer)
    EXCEPT
    SELECT country_region, state_name, calendar_date FROM sales_rows WHERE has_customer
), runs AS (
    SELECT *, calendar_date - row_number() OVER (
        PARTITION BY country_region, state_name ORDER BY calendar_date
    )::INT AS run
    FROM idle
)
SELECT country_region, state_name, min(calendar_date) AS first_date,
       max(calendar_date) AS last_date, count(*)::INT AS idle_days
FROM runs
GROUP BY country_region, state_name, run
