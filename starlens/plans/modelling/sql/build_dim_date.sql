-- uses: clean_sales, clean_forecast
WITH years AS (
    SELECT forecast_year FROM clean_forecast WHERE forecast_year BETWEEN 1 AND 9999
), covered AS (
    SELECT order_date AS d FROM clean_sales
    UNION SELECT make_date(forecast_year, 1, 1) FROM years
    UNION SELECT make_date(forecast_year, 12, 31) FROM years
), days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM covered
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key,
       d AS calendar_date,
       year(d)::INT AS calendar_year,
       quarter(d)::INT AS quarter_number,
       concat('Q', quarter(d), ' ', year(d)) AS quarter_name,
       month(d)::INT AS month_number,
       monthname(d) AS month_name,
       strftime(d, '%b') AS month_short,
       strftime(d, '%Y-%m') AS year_month,
       day(d)::INT AS day_number,
       dayname(d) AS day_name,
       isodow(d)::INT AS weekday_number,
       isodow(d) IN (6, 7) AS is_weekend
FROM days
