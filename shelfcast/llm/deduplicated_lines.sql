WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS split FROM documents)
), windows AS (
    SELECT doc_id, place, max(place) OVER three AS last_place, list(content) OVER three AS contents
    FROM (SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS content FROM lines)
    WHERE content <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, last_place FROM windows WHERE len(contents) = 3
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(place, last_place)) AS place, true AS gone
    FROM repeats
), cut AS (
    SELECT doc_id, count(gone) AS n_lines_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, cut.text, length(cut.text) AS n_chars, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cut USING (doc_id)
