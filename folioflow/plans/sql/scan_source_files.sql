SELECT
    file_id,
    split_part(path, '/', 1)::INT AS ano,
    split_part(path, '/', 2) AS folder,
    split_part(path, '/', 3) AS name,
    CASE
        WHEN folder = 'gabarito' THEN 'key'
        WHEN folder = 'padrao' THEN 'rubric'
        WHEN ano != 2025 OR regexp_matches(name, '_pv(_1)?\.pdf$', 'i') THEN 'booklet'
        WHEN contains(name, '_MP_') THEN 'matrix'
        ELSE 'skipped'
    END AS file_role
FROM exam_files
WHERE regexp_full_match(path, '[0-9]{4}/(prova|gabarito|padrao)/[^/]*\.pdf')
