SELECT
    c.event_id AS checkout_id,
    c.user_id,
    c.product_id,
    c.price,
    make_timestamp(epoch_us(c.event_ts))::DATE AS dt,
    u.event_id AS update_id,
    u.delivery_status
FROM (FROM shop_events WHERE event_id IS NOT NULL AND action = 'checkout') AS c
LEFT JOIN (FROM shop_events WHERE event_id IS NOT NULL AND action = 'delivery_status_update') AS u
    ON c.user_id = u.user_id
