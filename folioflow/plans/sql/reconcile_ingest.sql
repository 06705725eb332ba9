SELECT
    split_part(msg_key, '-', 1) AS prefix,
    count(*) AS deliveries,
    count(DISTINCT message_id) AS sent,
    deliveries - sent AS reprocessed,
    count(DISTINCT msg_key) AS documents,
    count(DISTINCT id) AS stored,
    documents - stored AS lost,
    stored / nullif((epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 1e6, 0) AS docs_per_second
FROM question_feed
LEFT JOIN questions ON id = msg_key
WHERE topic = 'questions' AND msg_key IS NOT NULL
GROUP BY prefix
