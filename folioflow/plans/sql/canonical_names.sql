WITH keyed AS (
    SELECT
        id,
        curso,
        string_split(id, '-') AS parts,
        CASE WHEN len(parts) < 4 THEN id ELSE array_to_string(parts[2:-3], '-') END AS slug
    FROM questions
),
winners AS (
    SELECT slug, curso
    FROM keyed
    GROUP BY slug, curso
    QUALIFY row_number() OVER (
        PARTITION BY slug
        ORDER BY count(*) DESC, len(regexp_extract_all(curso, '(^|[\s\pZ])\p{Lu}')) DESC, min(id)
    ) = 1
)
SELECT id, slug, winners.curso, winners.curso != keyed.curso AS changed
FROM keyed
JOIN winners USING (slug)
