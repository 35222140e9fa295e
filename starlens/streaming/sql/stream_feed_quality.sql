-- uses: judged_messages
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
       count(DISTINCT message_id) AS messages,
       count(*) - messages AS redeliveries,
       count(DISTINCT message_id) FILTER (is_cancelled) AS cancellations,
       count(DISTINCT message_id) FILTER (received_at > changed_at + INTERVAL 24 HOUR)
           AS late_messages,
       count(DISTINCT message_id) FILTER (is_cancelled IS NOT TRUE AND amount IS NULL)
           AS invalid_messages
FROM judged_messages
GROUP BY 1
