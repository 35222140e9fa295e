-- uses: padding
WITH kept AS (
    SELECT min(source_order) AS source_order, country_region, brand,
           if(isnan(forecast), NULL, forecast) AS amount, forecast_year
    FROM forecast_export
    GROUP BY ALL
)
SELECT source_order,
       trim(country_region, (FROM padding)) AS country_region,
       trim(brand, (FROM padding)) AS brand,
       (try_cast(round_even(amount * 100, 0) AS BIGINT) * 0.01)::DECIMAL(18, 2) AS forecast,
       forecast_year,
       coalesce(forecast <= 0, false) AS needs_review
FROM kept
