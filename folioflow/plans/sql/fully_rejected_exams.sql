WITH rejects AS (
    SELECT DISTINCT message_id, regexp_replace(msg_key, '(-[^-]*){1,2}$', '') AS exam_key
    FROM question_feed
    WHERE topic = 'rejects'
)
SELECT exam_key, count(*) AS rejects
FROM rejects
WHERE exam_key IS NOT NULL
    AND exam_key NOT IN (SELECT regexp_replace(id, '(-[^-]*){1,2}$', '') FROM questions)
GROUP BY exam_key
