WITH largest AS (
    SELECT curso, count(*) AS total, count(*) FILTER (anulada) AS annulled
    FROM questions
    GROUP BY curso
    ORDER BY total DESC, curso
    LIMIT 100
)
SELECT
    curso,
    total,
    100 * total / (SELECT max(total) FROM largest) AS percent_of_largest,
    (SELECT sum(total)::BIGINT FROM largest) AS all_questions,
    (SELECT count(*) FROM largest) AS all_courses,
    (SELECT sum(annulled)::BIGINT FROM largest) AS all_annulled
FROM largest
