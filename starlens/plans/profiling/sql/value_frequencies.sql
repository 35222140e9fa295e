-- uses: judged_sales
SELECT column_name, member_value, sum(copies)::BIGINT AS raw_rows, count(*) AS distinct_rows,
       raw_rows / (SELECT count(*) FROM sales_export) AS raw_share
FROM judged_sales
UNPIVOT INCLUDE NULLS (member_value FOR column_name IN (continent, country_region, brand, category))
GROUP BY column_name, member_value
