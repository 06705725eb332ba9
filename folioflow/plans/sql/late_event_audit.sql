WITH used AS (
    SELECT epoch_us(arrived_at) AS arrived, epoch_us(event_ts) AS happened
    FROM shop_events
    WHERE event_ts IS NOT NULL AND action IN ('click', 'add_to_cart')
),
fronts AS (
    SELECT
        *,
        max(happened) OVER (
            ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS front
    FROM used
),
measured AS (
    SELECT
        date_trunc('hour', make_timestamp(arrived)) AS arrival_hour,
        greatest(front - happened, 0) / 1e6 AS behind,
        len([
            k FOR k IN range(1, 6)
            IF (happened // 60000000 + k) * 60000000 <= front - 30000000
        ]) AS missed
    FROM fronts
)
SELECT
    arrival_hour,
    count(*) AS events,
    count(*) FILTER (behind > 0) AS out_of_order,
    count(*) FILTER (behind > 30) AS late,
    count(*) FILTER (missed = 5) AS dropped,
    sum(missed)::BIGINT AS missed_windows,
    max(behind) AS max_behind_seconds
FROM measured
GROUP BY arrival_hour
