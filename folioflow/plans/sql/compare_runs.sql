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
    max(latency) FILTER (run_no = 1) AS run_1,
    max(latency) FILTER (run_no = 2) AS run_2,
    max(latency) FILTER (run_no = 3) AS run_3,
    max(target) FILTER (percentile = 'p95') AS target_ms
FROM percentiles
WHERE run_no IN (1, 2, 3)
GROUP BY scenario, percentile
