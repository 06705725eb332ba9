WITH percentiles AS (
    SELECT
        run_no,
        scenario,
        unnest(['p50', 'p95', 'p99']) AS percentile,
        unnest(quantile_cont(latency_ms, [0.5, 0.95, 0.99])) AS latency,
        CASE scenario
            WHEN 'sem_cache' THEN 500
            WHEN 'com_cache' THEN 50
            WHEN 'misto' THEN 500
            WHEN 'estresse' THEN 2000
        END AS target
    FROM (SELECT DISTINCT * FROM api_log)
    WHERE op = 'search' AND run_no IS NOT NULL AND scenario IS NOT NULL AND latency_ms IS NOT NULL
    GROUP BY run_no, scenario
)
SELECT
    scenario,
    percentile,
    median(latency) AS median_ms,
    min(latency) AS min_ms,
    max(latency) AS max_ms,
    count(*) AS runs,
    target AS target_ms,
    (
        SELECT sum((p95.latency < p95.target)::INT)::BIGINT
        FROM percentiles AS p95
        WHERE p95.scenario = p.scenario AND p95.percentile = 'p95'
    ) AS runs_on_target
FROM percentiles AS p
GROUP BY scenario, percentile, target
