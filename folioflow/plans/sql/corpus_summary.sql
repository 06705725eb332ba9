WITH exams AS (
    SELECT
        *,
        CASE WHEN grau != 'Bacharelado' THEN curso || ' (' || grau || ')' ELSE curso END AS course,
        regexp_replace(id, '(-[^-]*){1,2}$', '') AS exam_key
    FROM questions
)
SELECT
    count(*) AS documents,
    count(DISTINCT (ano, area, course, exam_key)) AS exams,
    count(DISTINCT course) AS courses,
    count(DISTINCT area) AS areas,
    coalesce(array_to_string(list_sort(list(DISTINCT ano)), ','), '') AS years
FROM exams
