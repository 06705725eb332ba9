WITH years AS (
    SELECT ano, count(*) AS year_total FROM questions GROUP BY ano
),
leaders AS (
    SELECT
        ano,
        competencia,
        count(DISTINCT id) AS total,
        row_number() OVER (PARTITION BY ano ORDER BY total DESC, competencia)::INT
            AS competence_rank
    FROM (SELECT id, ano, unnest(competencias) AS competencia FROM questions)
    WHERE competencia IS NOT NULL
    GROUP BY ano, competencia
    QUALIFY competence_rank <= 30
)
SELECT ano, competencia, year_total, coalesce(total, 0) AS total, competence_rank
FROM years
LEFT JOIN leaders USING (ano)
