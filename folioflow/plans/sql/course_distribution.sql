SELECT
    curso,
    row_number() OVER (ORDER BY count(*) DESC, curso)::INT AS course_rank,
    count(*) AS total,
    count(*) FILTER (anulada) AS annulled,
    count(*) FILTER (tipo_questao = 'objetiva') AS objective,
    count(*) FILTER (tipo_questao = 'discursiva') AS essays,
    count(*) FILTER (componente = 'FG') AS fg,
    count(*) FILTER (componente = 'CE') AS ce
FROM questions
GROUP BY curso
QUALIFY course_rank <= 100
