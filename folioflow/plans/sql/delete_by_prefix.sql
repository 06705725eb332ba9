SELECT id, ano, curso, enunciado
FROM questions
WHERE id[:3] NOT IN ('bvz', 'bfc', 'bfk', 'bfe')
