SELECT
    make_timestamp(epoch_us(event_ts))::DATE AS dt,
    product_id,
    count(*) FILTER (action = 'click') AS total_clicks,
    count(*) FILTER (action = 'add_to_cart') AS total_cart_additions,
    count(*) FILTER (action = 'checkout') AS total_checkouts,
    coalesce(sum(price) FILTER (action = 'checkout'), 0) AS total_revenue,
    if(total_clicks = 0, 0, 100 * total_checkouts / total_clicks) AS conversion_rate
FROM shop_events
WHERE event_id IS NOT NULL
GROUP BY dt, product_id
