"""DuckDB SQL reference implementations of two named queries, used to verify results in tests."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH pages AS (
    SELECT DISTINCT coalesce(source, '') AS host, coalesce(text, '') AS text FROM documents
), lines AS (
    SELECT host, page, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, md5(text) AS page, string_split(text, chr(10)) AS parts FROM pages)
    WHERE text != ''
), trimmed AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content FROM lines
), boilerplate AS (
    SELECT host, content, true AS dropped
    FROM trimmed JOIN (SELECT host, count(*) AS total FROM pages GROUP BY host) USING (host)
    WHERE content != ''
    GROUP BY host, content, total
    HAVING count(DISTINCT page) >= 5 AND count(DISTINCT page) / total > 0.02
), cleaned AS (
    SELECT host, page, count(*) AS n_lines, count(dropped) AS n_dropped,
        string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE dropped IS NULL) AS remaining
    FROM trimmed LEFT JOIN boilerplate USING (host, content)
    GROUP BY host, page
)
SELECT d.doc_id, d.source, CASE WHEN d.text IS NOT NULL THEN coalesce(c.remaining, '') END AS text,
    coalesce(c.n_lines, 0) AS n_lines, coalesce(c.n_dropped, 0) AS n_dropped
FROM documents d LEFT JOIN cleaned c ON c.host = coalesce(d.source, '') AND c.page = md5(d.text)
"""

WARC_ROUND_TRIP = """
WITH records AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS sha1,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
), digits AS (
    -- Five hex digits are four digits of base 32.
    SELECT sha1, place,
        (CAST('0x' || substr(sha1, place // 4 * 5 + 1, 5) AS BIGINT) >> (15 - place % 4 * 5)) & 31
            AS digit
    FROM (SELECT sha1, unnest(range(32)) AS place FROM (SELECT DISTINCT sha1 FROM records))
), digests AS (
    SELECT sha1,
        string_agg(substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', digit + 1, 1), '' ORDER BY place)
            AS payload_digest
    FROM digits GROUP BY sha1
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to, coalesce(nullif(url, ''), 'about:blank') AS url
FROM records JOIN digests USING (sha1)
"""
