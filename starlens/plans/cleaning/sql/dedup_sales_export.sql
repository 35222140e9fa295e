SELECT min(source_order) AS source_order,
       * EXCLUDE (source_order, quantity, net_price),
       if(isnan(quantity), NULL, quantity) AS quantity,
       if(isnan(net_price), NULL, net_price) AS net_price,
       count(*) AS copies
FROM sales_export
GROUP BY ALL
