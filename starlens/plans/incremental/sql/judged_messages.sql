-- The feed's messages with their clean date, quantity, price and amount; null if invalid.
-- uses: padding
SELECT *,
       CASE WHEN day_text SIMILAR TO '\d\d?/\d\d?/\d{4}' AND day_text NOT LIKE '%/0000'
            THEN try_strptime(day_text, '%m/%d/%Y')::DATE END AS order_day,
       CASE WHEN isfinite(quantity) AND quantity > 0 THEN trunc(quantity)::BIGINT END AS units,
       CASE WHEN isfinite(net_price) AND net_price > 0
            THEN round_even(net_price * 10000, 0) / 10000 END AS price,
       CASE WHEN order_day IS NOT NULL
            THEN (round_even(units * price * 100, 0)::BIGINT * 0.01)::DECIMAL(18, 2) END AS amount
FROM (SELECT *, trim(order_date, (FROM padding)) AS day_text FROM order_line_feed)
