SELECT
    min(id) AS id,
    regexp_replace(lower(enunciado), '[^\pL\pN_]+', ' ', 'g')[:200] AS statement_key,
    arg_min(competencias[1], id) AS label,
    split_part(label, '.', 1) AS class_code,
    count(*) AS copies
FROM questions
WHERE ano = 2025 AND componente = 'FG' AND competencias[1] IS NOT NULL
GROUP BY statement_key
