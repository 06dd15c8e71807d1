WITH numbered AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line, unnest(string_split(lower_text, chr(10))) AS lower_line,
        (generate_subscripts(string_split(text, chr(10)), 1) - 1)::INT AS number
    FROM document_words
),
worded AS (SELECT *, list_distinct(regexp_extract_all(lower_line, '[^\x20\x09-\x0D]+')) AS words FROM numbered),
held AS (SELECT doc_id, number, len(words) AS size, unnest(words) AS word FROM worded),
later AS (
    SELECT DISTINCT b.doc_id, b.number, true AS gone FROM held a JOIN held b USING (word)
    WHERE (a.doc_id, a.number) < (b.doc_id, b.number)
    GROUP BY a.doc_id, a.number, a.size, b.doc_id, b.number, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
)
SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
FROM numbered LEFT JOIN later USING (doc_id, number) GROUP BY doc_id
