SELECT
    strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%d') AS folder,
    count(*) AS lines,
    count(DISTINCT line) AS distinct_lines,
    sum(length(line))::BIGINT AS characters
FROM shop_log
GROUP BY folder
UNION ALL
SELECT 'live', count(*), count(DISTINCT line), coalesce(sum(length(line)), 0)::BIGINT
FROM shop_log
