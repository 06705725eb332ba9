WITH windows AS (
    SELECT
        product_id,
        date_trunc('minute', make_timestamp(epoch_us(event_ts))) - to_minutes(back) AS window_start,
        count(*) AS click_count
    FROM (SELECT *, unnest(range(5)) AS back FROM shop_events)
    WHERE event_ts IS NOT NULL AND action IN ('click', 'add_to_cart')
    GROUP BY ALL
)
SELECT
    product_id,
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    click_count,
    click_count >= 10 AS alert_trend
FROM windows
