-- uses: judged_sales
SELECT count(*) AS rows_checked,
       count(*) FILTER ((color = subcategory) IS NOT TRUE) AS mismatches,
       mismatches = 0 AS color_dropped
FROM judged_sales
