WITH pairs AS (
    SELECT metric, try_cast(label AS DOUBLE) AS bound, value,
        lag(value) OVER (PARTITION BY metric, instance, label ORDER BY ts) AS earlier
    FROM metric_samples
    WHERE ends_with(metric, '_bucket') AND value IS NOT NULL
        AND regexp_full_match(label, '\+Inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
), rising AS (
    SELECT metric, bound,
        max(sum(if(value < earlier, value, value - earlier)))
            OVER (PARTITION BY metric ORDER BY bound) AS upto
    FROM pairs WHERE earlier IS NOT NULL GROUP BY metric, bound
), buckets AS (
    SELECT *, lag(bound, 1, 0) OVER by_bound AS low, lag(upto, 1, 0) OVER by_bound AS below,
        max(upto) FILTER (isinf(bound)) OVER (PARTITION BY metric) AS observations
    FROM rising WINDOW by_bound AS (PARTITION BY metric ORDER BY bound)
    QUALIFY observations > 0 AND count(*) OVER (PARTITION BY metric) > 1
), ranks AS (
    SELECT *, unnest([50, 95, 99]) AS wanted FROM buckets
), quantiles AS (
    SELECT metric, observations, wanted,
        if(isinf(bound), low,
            low + (bound - low) * (wanted * observations / 100 - below) / (upto - below)) AS value
    FROM ranks WHERE 100 * upto >= wanted * observations
    QUALIFY row_number() OVER (PARTITION BY metric, wanted ORDER BY bound) = 1
)
SELECT metric, observations, max(value) FILTER (wanted = 50) AS p50,
    max(value) FILTER (wanted = 95) AS p95, max(value) FILTER (wanted = 99) AS p99
FROM quantiles GROUP BY metric, observations
