WITH samples AS (
    SELECT DISTINCT metric, instance, label, epoch_us(ts) AS taken, value
    FROM metric_samples
    WHERE value IS NOT NULL AND ends_with(metric, '_total')
),
in_range AS (
    SELECT *, ((taken + 9999999) // 10000000 + unnest(range(6))) * 10000000 AS step FROM samples
),
paired AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, instance, label, step ORDER BY taken) AS earlier
    FROM in_range
),
per_series AS (
    SELECT
        metric,
        label,
        step,
        sum(CASE WHEN value < earlier THEN value ELSE value - earlier END) AS growth,
        (max(taken) - min(taken)) / 1e6 AS duration
    FROM paired
    GROUP BY metric, instance, label, step
    HAVING count(*) >= 2
)
SELECT
    metric,
    label,
    make_timestamp(step) AS step_ts,
    count(*) AS series,
    sum(growth) AS increase,
    sum(growth / duration) AS rate
FROM per_series
GROUP BY metric, label, step
