WITH texts AS (
    SELECT
        file_id,
        page,
        regexp_replace(
            coalesce(array_to_string([b.text FOR b IN blocks], ''), ''), '[ƟƩ]', '', 'g'
        ) AS text
    FROM exam_pages
)
SELECT
    file_id,
    page,
    len(regexp_extract_all(text, '[\x{0180}-\x{036F}\x{03E2}-\x{03FF}]'))::INT AS odd_chars,
    len(regexp_extract_all(text, '\pL'))::INT AS letters,
    len([c FOR c IN regexp_extract_all(text, '\pL') IF unicode(c) > 383])::INT AS foreign_letters,
    odd_chars >= 15 OR letters >= 40 AND 100 * foreign_letters > 15 * letters AS illegible
FROM texts
