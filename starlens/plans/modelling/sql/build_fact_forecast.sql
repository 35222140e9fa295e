-- uses: clean_forecast, build_dim_geography, build_dim_brand
SELECT row_number() OVER (ORDER BY source_order) AS forecast_key,
       forecast_year, geography_key, brand_key, forecast
FROM clean_forecast
LEFT JOIN build_dim_geography USING (country_region)
LEFT JOIN build_dim_brand USING (brand)
