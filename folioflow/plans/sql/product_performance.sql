SELECT
    category,
    product_id,
    product_name,
    count(*) FILTER (action = 'click') AS total_clicks,
    count(*) FILTER (action = 'add_to_cart') AS total_cart_additions,
    count(*) FILTER (action = 'checkout') AS total_checkouts,
    sum(CASE WHEN action = 'checkout' THEN price ELSE 0 END) AS total_revenue,
    count(DISTINCT user_id) AS unique_buyers,
    if(total_clicks = 0, 0, 100 * total_checkouts / total_clicks) AS conversion_rate
FROM shop_events
WHERE event_id IS NOT NULL
GROUP BY category, product_id, product_name
