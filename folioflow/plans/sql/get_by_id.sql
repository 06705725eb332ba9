SELECT DISTINCT
    request_id,
    CASE WHEN user_id IS NULL THEN 401 WHEN id IS NULL THEN 404 ELSE 200 END AS status,
    id,
    ano,
    curso,
    enunciado,
    CASE WHEN user_role = 'professor' THEN gabarito END AS gabarito,
    CASE WHEN user_role = 'professor' THEN padrao_resposta END AS padrao_resposta
FROM api_log
LEFT JOIN questions ON id = question_id AND user_id IS NOT NULL
WHERE op = 'get'
