WITH exams AS (
    SELECT
        *,
        CASE WHEN grau != 'Bacharelado' THEN curso || ' (' || grau || ')' ELSE curso END AS course,
        regexp_replace(id, '(-[^-]*){1,2}$', '') AS exam_key
    FROM questions
),
rejects AS (
    SELECT DISTINCT message_id, regexp_replace(msg_key, '(-[^-]*){1,2}$', '') AS exam_key
    FROM question_feed
    WHERE topic = 'rejects'
),
counts AS (
    SELECT
        ano,
        area,
        coalesce(course, 'Total') AS course,
        exam_key,
        count(*) FILTER (tipo_questao = 'objetiva') AS objective,
        count(*) FILTER (tipo_questao != 'objetiva') AS essays,
        count(*) FILTER (anulada) AS annulled,
        count(*) FILTER (tem_midia_nao_textual) AS with_media
    FROM exams
    GROUP BY GROUPING SETS ((ano, area, exams.course, exam_key), ())
)
SELECT
    *,
    (SELECT count(*) FROM rejects AS r WHERE r.exam_key = c.exam_key OR c.ano IS NULL) AS rejected
FROM counts AS c
