-- uses: named_forecast, clean_forecast
WITH entries(country_region, brand, forecast_year, stored, incoming) AS (
    SELECT country_region, brand, calendar_year, forecast, NULL FROM named_forecast
    UNION ALL SELECT country_region, brand, forecast_year, NULL, forecast FROM clean_forecast
)
SELECT country_region, brand, forecast_year,
       sum(stored) AS old_forecast,
       coalesce(sum(incoming), sum(stored)) AS forecast,
       CASE WHEN old_forecast IS NULL THEN 'inserted'
            WHEN old_forecast != forecast THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM entries
WHERE country_region IS NOT NULL AND brand IS NOT NULL AND forecast_year IS NOT NULL
  AND coalesce(stored, incoming) IS NOT NULL
GROUP BY 1, 2, 3
