WITH messages AS (
    SELECT partition_no, offset_no, epoch_us(sent_at) AS sent
    FROM question_feed
    WHERE topic = 'questions'
),
steps AS (
    SELECT DISTINCT (sent + 9999999) // 10000000 * 10000000 AS step FROM messages
),
ends AS (
    SELECT step, partition_no, max(offset_no) + 1 AS log_end
    FROM steps
    JOIN messages ON sent <= step
    GROUP BY ALL
),
commits AS (
    SELECT label, epoch_us(ts) AS taken, greatest(floor(max(value)), 0)::BIGINT AS committed
    FROM metric_samples
    WHERE metric = 'ingest_committed_offset' AND value IS NOT NULL
    GROUP BY ALL
),
lags AS (
    SELECT step, greatest(log_end - coalesce(committed, 0), 0) AS behind
    FROM ends
    ASOF LEFT JOIN commits ON partition_no::VARCHAR = label AND step >= taken
)
SELECT
    make_timestamp(step) AS step_ts,
    sum(behind)::BIGINT AS total_lag,
    max(behind) AS max_lag,
    count(*) FILTER (behind > 0) AS lagging_partitions
FROM lags
GROUP BY step
