-- uses: clean_sales
WITH cells AS (
    FROM (SELECT source_order, COLUMNS(* EXCLUDE (source_order))::VARCHAR FROM clean_sales)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (source_order))))
), pairs(child_column, parent_column) AS (
    SELECT 'product_key', unnest(['product_name', 'brand', 'category', 'subcategory'])
    UNION ALL
    SELECT 'customer_key', unnest(['customer_code', 'customer_name', 'education', 'occupation',
                                   'continent', 'city', 'state_name', 'country_region'])
    UNION ALL
    VALUES ('subcategory', 'category'), ('city', 'state_name'),
           ('state_name', 'country_region'), ('country_region', 'continent')
), claims AS (
    SELECT child_column, parent_column, child.text AS child_value, parent.text AS parent_value,
           first_value(parent.text) OVER (
               PARTITION BY child_column, parent_column, child.text ORDER BY child.source_order
           ) AS first_parent
    FROM pairs
    JOIN cells AS child ON child.name = child_column
    JOIN cells AS parent ON parent.name = parent_column AND parent.source_order = child.source_order
    WHERE child.text IS NOT NULL
)
SELECT child_column, parent_column, child_value,
       count(DISTINCT [parent_value]) AS parent_values,
       first_parent,
       count(*) FILTER (parent_value IS DISTINCT FROM first_parent) AS other_lines
FROM claims
GROUP BY ALL
HAVING parent_values > 1
