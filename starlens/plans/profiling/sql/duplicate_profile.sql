-- uses: judged_sales
SELECT coalesce(sum(copies), 0)::BIGINT AS raw_rows,
       count(*) AS distinct_rows,
       raw_rows - distinct_rows AS duplicate_rows,
       duplicate_rows / nullif(raw_rows, 0) AS duplicate_rate,
       coalesce(max(copies), 0) AS max_copies,
       coalesce(sum(revenue * copies), 0) AS raw_revenue,
       coalesce(sum(revenue), 0) AS distinct_revenue,
       raw_revenue / nullif(distinct_revenue, 0) AS inflation
FROM (
    SELECT copies, if(bad_quantity OR bad_price, 0, quantity * net_price) AS revenue
    FROM judged_sales
)
