WITH samples AS (
    SELECT DISTINCT metric, instance, label, epoch_us(ts) AS micros, value
    FROM metric_samples
    WHERE metric IN ('cache_hits_total', 'cache_misses_total') AND value IS NOT NULL
), in_range AS (
    SELECT *, (micros + 9999999) // 10000000 + unnest(range(30)) AS step FROM samples
), pairs AS (
    SELECT *,
        lag(value) OVER (PARTITION BY metric, instance, label, step ORDER BY micros) AS earlier
    FROM in_range
), rates AS (
    SELECT metric, step,
        sum(if(value < earlier, value, value - earlier)) * 1e6 / (max(micros) - min(micros)) AS rate
    FROM pairs GROUP BY metric, instance, label, step HAVING count(*) > 1
), totals AS (
    SELECT step,
        sum(rate) FILTER (metric = 'cache_hits_total') AS hits_per_second,
        sum(rate) FILTER (metric = 'cache_misses_total') AS misses_per_second
    FROM rates GROUP BY step
)
SELECT make_timestamp(step * 10000000) AS step_ts, hits_per_second, misses_per_second,
    hits_per_second / nullif(hits_per_second + misses_per_second, 0) AS hit_rate
FROM totals
