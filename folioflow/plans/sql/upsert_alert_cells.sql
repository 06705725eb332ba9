WITH windows AS (
    SELECT
        product_id,
        date_trunc('minute', make_timestamp(epoch_us(event_ts))) - to_minutes(back) AS window_start,
        count(*) AS click_count
    FROM (SELECT *, unnest(range(5)) AS back FROM shop_events)
    WHERE event_ts IS NOT NULL AND action IN ('click', 'add_to_cart')
    GROUP BY ALL
),
alerts AS (
    SELECT
        *,
        coalesce(product_id::VARCHAR, 'None') AS product,
        window_start + INTERVAL 5 MINUTE AS window_end
    FROM windows
)
SELECT
    product || '_' || epoch_ms(window_end) AS row_key,
    unnest(['cf_metrics', 'cf_metrics', 'cf_metrics', 'cf_metrics', 'cf_alerts']) AS family,
    unnest(['product_id', 'click_count', 'window_start', 'window_end', 'is_trend']) AS qualifier,
    unnest([
        product,
        click_count::VARCHAR,
        strftime(window_start, '%Y-%m-%d %H:%M:%S'),
        strftime(window_end, '%Y-%m-%d %H:%M:%S'),
        CASE WHEN click_count >= 10 THEN 'True' ELSE 'False' END
    ]) AS cell_value
FROM alerts
