WITH samples AS (
    SELECT metric, instance, label, epoch_us(ts) AS taken, value
    FROM metric_samples
    WHERE value IS NOT NULL AND NOT ends_with(metric, '_total') AND NOT ends_with(metric, '_bucket')
),
fresh AS (
    SELECT *, ((taken + 4999999) // 5000000 + unnest(range(60))) * 5000000 AS step FROM samples
),
per_series AS (
    SELECT metric, step, arg_max(value, taken) AS latest
    FROM fresh
    WHERE step <= (SELECT max(taken) FROM samples)
    GROUP BY metric, instance, label, step
)
SELECT
    metric,
    make_timestamp(step) AS step_ts,
    count(*) AS series,
    sum(latest) AS value_sum,
    max(latest) AS value_max
FROM per_series
GROUP BY metric, step
