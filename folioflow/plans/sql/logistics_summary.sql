SELECT
    make_timestamp(epoch_us(c.event_ts))::DATE AS dt,
    u.delivery_status,
    count(c.user_id) AS orders_count,
    sum(c.price) AS total_order_value
FROM (FROM shop_events WHERE event_id IS NOT NULL AND action = 'checkout') AS c
LEFT JOIN (FROM shop_events WHERE event_id IS NOT NULL AND action = 'delivery_status_update') AS u
    ON c.user_id = u.user_id
GROUP BY ALL
