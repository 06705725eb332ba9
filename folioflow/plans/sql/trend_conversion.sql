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
        window_start > lag(window_start) OVER in_time + INTERVAL 5 MINUTE AS follows_gap
    FROM windows
    WHERE click_count >= 10 AND product_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY product_id ORDER BY window_start)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows_gap) OVER (PARTITION BY product_id ORDER BY window_start) AS spell
    FROM alerts
),
spells AS (
    SELECT
        product_id,
        min(window_start) AS spell_start,
        max(window_start) + INTERVAL 5 MINUTE AS spell_end,
        count(*) AS alert_windows,
        max(click_count) AS peak_count
    FROM numbered
    GROUP BY product_id, spell
)
SELECT s.*, count(c.event_id) AS checkouts, coalesce(sum(c.price), 0) AS revenue
FROM spells AS s
LEFT JOIN (FROM shop_events WHERE event_id IS NOT NULL AND action = 'checkout') AS c
    ON c.product_id = s.product_id
    AND epoch_us(c.event_ts) >= epoch_us(s.spell_start)
    AND epoch_us(c.event_ts) < epoch_us(s.spell_end)
GROUP BY ALL
