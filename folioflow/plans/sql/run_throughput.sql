WITH runs AS (
    SELECT
        run_no,
        count(*) AS requests,
        requests / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 0) AS requests_per_second,
        requests - count(*) FILTER (status BETWEEN 200 AND 399) AS failed,
        failed / requests AS error_rate
    FROM (SELECT DISTINCT * FROM api_log)
    WHERE op = 'search' AND run_no IS NOT NULL
    GROUP BY run_no
)
SELECT *, error_rate = (SELECT max(error_rate) FROM runs) AS is_worst
FROM runs
