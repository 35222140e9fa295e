-- uses: sales_rows, counted_forecast
SELECT country_region, coalesce(sold, 0) AS line_count, forecast,
       dense_rank() OVER (ORDER BY line_count DESC)::INT AS line_rank,
       CASE WHEN forecast IS NOT NULL
            THEN dense_rank() OVER (ORDER BY forecast DESC NULLS LAST)::INT END AS forecast_rank,
       coalesce(line_rank = forecast_rank, false) AS ranks_agree
FROM (SELECT country_region, count(*) AS sold FROM sales_rows GROUP BY ALL)
FULL JOIN (SELECT country_region, sum(forecast) AS forecast FROM counted_forecast GROUP BY ALL)
    USING (country_region)
WHERE country_region IS NOT NULL
