WITH texts AS (
    SELECT
        *,
        list_concat(
            [texto_base, enunciado],
            [option.value FOR option IN list_sort(map_entries(alternativas))],
            [tabelas_texto]
        ) AS parts
    FROM questions
)
SELECT
    id,
    ano,
    curso,
    padrao_resposta,
    coalesce(array_to_string([part FOR part IN parts IF part != ''], ' '), '') AS texto_completo
FROM texts
