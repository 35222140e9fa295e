-- Every stored forecast row with its country and brand by name.
SELECT forecast_year AS calendar_year, country_region, brand, forecast
FROM mart_forecast
LEFT JOIN mart_geography USING (geography_key)
LEFT JOIN mart_brand USING (brand_key)
