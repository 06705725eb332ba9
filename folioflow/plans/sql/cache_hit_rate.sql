WITH searches_once AS (
    SELECT DISTINCT
        request_id,
        make_timestamp(epoch_us(ts) // 300000000 * 300000000) AS window_start,
        cache_hit
    FROM api_log
    WHERE op = 'search'
),
counts AS (
    SELECT
        window_start,
        count(*) FILTER (cache_hit) AS hits,
        count(*) FILTER (NOT cache_hit) AS misses,
        nullif(hits + misses, 0) AS asked,
        hits * 10000 // asked AS units,
        2 * (hits * 10000 % asked) AS twice_rest
    FROM searches_once
    GROUP BY ROLLUP (window_start)
)
SELECT
    window_start,
    hits,
    misses,
    (units + (twice_rest > asked OR twice_rest = asked AND units % 2 = 1)::INT) / 1e4 AS hit_rate
FROM counts
